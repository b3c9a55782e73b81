"""Token counts against the libraries' own on whole texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import token_counts
from millrace.llm.token_counts import byte_batches, count_tokens, token_count
from millrace.llm.tokens import default_tokenizer

TEXTS = [None, "", " ", "one", "one", "Two  words\n", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>", "<s> é</s>",
         "word " * 9000, "nobreak" * 9000, "🙂\t1.5\r\n" * 50]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_librarys_own(spark, monkeypatch, name):
    path = default_tokenizer(name)
    if name.endswith(".model"):
        own = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)
        def own(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(TEXTS)], "n int, text string, N_TOKENS string")
    got = {r.n: r for r in count_tokens(rows, "n", "text", path, limit=100).collect()}
    wanted = {i: (len((t or "").encode()), len(own(t or ""))) for i, t in enumerate(TEXTS)}
    assert {i: (r.n_bytes, r.n_tokens) for i, r in got.items()} == wanted
    assert all(r.over_limit == (r.n_tokens > 100) for r in got.values())
    assert rows.filter("n < 0").select(token_count("text", path)).collect() == []


def test_batches_hold_about_equal_bytes():
    texts = pa.array(["a" * 5, None, "b" * 30, "c", "d" * 9, "é", ""])
    parts = [part.to_pylist() for part in byte_batches(texts, 10)]
    assert parts == [["aaaaa", None], ["b" * 30], ["c", "d" * 9], ["é", ""]]
    assert token_counts.BATCH_BYTES < 1 << 24
