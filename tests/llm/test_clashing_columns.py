"""Further columns with clashing names, and a very long text, change no operator's result."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.language import LanguageModel, codewords, features, predict_languages
from millrace.llm.mixing import rake, sample_to_targets
from millrace.llm.packing import pack
from millrace.llm.prefix_hash import compare_neighbours
from millrace.llm.sharding import shard_by_key
from millrace.llm.simhash import near_duplicates
from millrace.llm.token_alignment import align_tokens
from millrace.llm.token_counts import count_tokens
from millrace.llm.token_store import read_documents, write_tokens
from millrace.llm.tokens import default_tokenizer

TOKENIZER = default_tokenizer()
OPERATORS = {
    "pack": lambda df: pack(df, "doc_id", "text", TOKENIZER),
    "predict_languages": lambda df: predict_languages(df, "doc_id", "text", "lang"),
    "sample_to_targets": lambda df: sample_to_targets(df, "doc_id", "text", "source", "lang", "source"),
    "compare_neighbours": lambda df: compare_neighbours(df, "doc_id", "text"),
    "token_store": lambda df: read_documents(write_tokens(df, "doc_id", "text", TOKENIZER), df.toDF(*(
        c if i == 0 else f"_{i}" for i, c in enumerate(df.columns))), "doc_id"),
    "shard_by_key": lambda df: shard_by_key(df, "doc_id", "text", 16),
    "near_duplicates": lambda df: near_duplicates(df, "doc_id", "text"),
    "count_tokens": lambda df: count_tokens(df, "doc_id", "text", TOKENIZER),
    "align_tokens": lambda df: align_tokens(df, "doc_id", "text", TOKENIZER, default_tokenizer("piece_bpe_32k.model")),
}


@pytest.fixture(scope="module")
def tables(documents):
    pick = random.Random(1)
    words = ["anly", "the", "éa", "x.", "of\n", "🙂", "12", "ich", "licensed", "me@a.b"]
    rows = [(i, " ".join(pick.choice(words) for _ in range(pick.randint(0, 90))), pick.choice(("en", "de")), f"s{i % 3}") for i in range(40)]
    rows.append((50, " ".join(pick.choice(words) for _ in range(800_000)), "en", "s1"))
    plain = documents(rows).coalesce(1)
    more = ("TEXT", "Lang", "key", "block", "version", "start", "shard", "tokens", "found", "topic")
    return plain, plain.select("*", *(F.lit(name).alias(name) for name in more))


@pytest.mark.parametrize("name", [*OPERATORS])
def test_further_columns_do_no_harm(tables, name):
    plain, clashing = (OPERATORS[name](df).collect() for df in tables)
    assert sorted(map(str, plain)) == sorted(map(str, clashing)) and len(plain) >= 41


def test_decoding_chooses_the_nearest_codeword():
    """With every bit certain and equally reliable, the loss counts the bits that differ."""
    code = codewords(6)
    draw = np.random.default_rng(1)
    for _ in range(100):
        bits = draw.choice([-1, 1], code.shape[1])
        weights = np.zeros((len(features("abc")) + 1, code.shape[1]))
        weights[-1] = bits
        model = LanguageModel(tuple("abcdef"), code, weights, np.full(code.shape[1], 1 / code.shape[1]))
        differing = (code != bits).sum(axis=1)
        found, score, _ = model.predict("abc")
        assert differing["abcdef".index(found)] == differing.min()
        assert score == pytest.approx(1 - differing.min() / code.shape[1])


def test_raked_masses_equal_plain_loops():
    draw = np.random.default_rng(2)
    members = [np.array([i // 6 for i in range(24)]), np.array([i % 3 for i in range(24)])]
    available, targets, total = draw.uniform(1, 9, 24), [np.array([.1, .2, .3, .4]), np.array([.5, .3, .2])], 40.0
    kept = [m * total / available.sum() for m in available]
    for _ in range(2000):
        for which, shares in zip(members, targets):
            now = [sum(k for k, w in zip(kept, which) if w == v) for v in range(len(shares))]
            kept = [min(k * shares[w] * total / now[w], m) for k, w, m in zip(kept, which, available)]
    assert rake(available, members, targets, total) == pytest.approx(kept, rel=1e-4)
