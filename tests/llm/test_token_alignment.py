"""Token alignment against plain loops over the tokens of whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import token_alignment
from millrace.llm.token_alignment import align_tokens, terminals
from millrace.llm.tokens import byte_letters, default_tokenizer

FIRST, SECOND = default_tokenizer(), default_tokenizer("piece_bpe_32k.model")
TEXTS = [None, "", " ", "one", "one", "Unbelievably tokenised words,\n\tand 1234.5 more!", "a▁b", "<|endoftext|> </s> <0x41>",
         "naïve 🙂🙂 café́", "the quick brown fox " * 300, "supercalifragilistic" * 200, "▁" + "word " * 500]


def spans(pieces):
    """(start, end) of byte strings that follow each other."""
    ends = np.cumsum([*map(len, pieces)]).tolist()
    return [*zip([0, *ends], ends)]


def plain(texts):
    """The same numbers by comparing every token with every other."""
    tokenizer, model = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    tokenizer.encode_special_tokens = True
    value = {letter: byte for byte, letter in byte_letters().items()}
    documents = []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        a_bytes = [bytes(value[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                   model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            documents.append((0, 0, [], []))
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= end)
                                   for ids, own in ((a, a_spans), (b, b_spans))))
            start = end
        documents.append((len(a), len(b), groups, links))
    count = Counter(link for *_, links in documents for link in links)
    highest = Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    return [(n_a, n_b, len(groups), len(links), sum(count[k] == highest[k[1]] for k in links), sum(count[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, links in documents]


def test_alignment_equals_plain_loops(spark):
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "n int, text string, block int, TEXT string")
    got = align_tokens(rows, "n", "text", FIRST, SECOND).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == plain(TEXTS)


def test_parts_and_blocks_change_nothing(monkeypatch):
    align = token_alignment.Aligner(FIRST, SECOND)
    whole = [s for block in token_alignment._blocks(enumerate(TEXTS), align) for s in block]
    monkeypatch.setattr(token_alignment, "PART_CHARS", 40)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 300)
    blocks = [*token_alignment._blocks(enumerate(TEXTS), align)]
    parts = [s for block in blocks for s in block]
    assert len(blocks) > 2 and [s.key for s in parts] == [*range(len(TEXTS))]
    for one, other in zip(whole, parts):
        assert one.counts.tolist() == other.counts.tolist()
        assert (one.digest and one.digest.hexdigest()) == (other.digest and other.digest.hexdigest())


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "k long, t string"), "k", "t", FIRST, SECOND).collect() == []


def test_long_chains_reach_their_last_token():
    a_ends, b_ends = np.arange(2, 2001, 2), np.append(np.arange(1, 2000, 2), 2000)
    of_a, of_b = terminals(a_ends, b_ends)
    assert set(of_a.tolist()) == set(of_b.tolist()) == {len(b_ends) - 1}
