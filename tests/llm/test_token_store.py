"""The perfect hash, and an exact round trip through the id files."""

from __future__ import annotations

import zlib

import numpy as np

from millrace.llm import token_store
from millrace.llm.token_store import PerfectHash, locate, read_documents, write_tokens
from millrace.llm.tokens import default_tokenizer, encoder


def test_perfect_hash_numbers_every_key_once():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 63, 5000):
        first, second = draw.integers(0, 2**64, (2, n), dtype=np.uint64)
        assert sorted(PerfectHash.build(first, second).numbers(first, second)) == list(range(n))


def test_documents_come_back_by_key(spark, documents, monkeypatch):
    monkeypatch.setattr(token_store, "KEYS_PER_BUCKET", 50)
    rows = [(i * 3, f"text number {i} of many\n" * (i % 5)) for i in range(300)]
    rows += [(9, "a second text under a key"), (9, "a second text under a key"), (None, "no key"), (1000, None)]
    table = documents(rows).repartition(4)
    store = write_tokens(table, "doc_id", "text", default_tokenizer())
    got = read_documents(store, table, "doc_id", with_ids=True).collect()
    encode = encoder(default_tokenizer())
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted(
        (str(k), [*encode.encode(t).tolist(), 0]) for k, t in rows)
    got.sort(key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.n_tokens == len(r.ids) for r in got)
    unknown = spark.range(1, 900, 3)
    assert locate(store, unknown, "id").collect() == []


def test_empty_table(spark, documents):
    table = documents([])
    assert read_documents(write_tokens(table, "doc_id", "text", default_tokenizer()), table, "doc_id").collect() == []
