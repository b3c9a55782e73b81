"""Token ids of keyed documents in raw files, with constant-time access by key.

Documents are encoded in key order.  Every task writes one shard: a payload
file of bare ids and a file with each document's number of ids.  A minimal
perfect hash index maps keys to places in the shards.  It is split into buckets
of bounded size; a bucket's levels of bits give each of its keys a slot of its
own, and the slot holds a fingerprint, which turns away keys that were never
stored, and the shard and number of the key's documents.
"""

from __future__ import annotations

import io
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.files import read_at, read_stream, unique_path, write_stream
from millrace.llm.tables import arrow_schema, pick, read_table, record_batch, stored
from millrace.llm.tokens import default_tokenizer, encoder
from millrace.session import fresh_location

KEYS_PER_BUCKET = 200_000
# Bits per key and level; more bits mean fewer levels.
SPARSENESS = 1.5
_SIZES = ".sizes"


class PerfectHash:
    """Numbers n distinct keys 0 to n - 1 without storing them.

    A key's bit is set on the first level where no other remaining key falls on
    the same position; its number is how many bits are set before it.
    """

    def __init__(self, levels: np.ndarray, words: np.ndarray, ranks: np.ndarray) -> None:
        self.levels, self.words, self.ranks = levels, words, ranks

    @staticmethod
    def _positions(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        x = first + np.uint64(2 * level + 1) * second
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        """From two independent 64-bit hashes of every key."""
        bits, levels = [], [0]
        while len(first):
            if len(levels) > 100:
                raise ValueError("two keys share both of their hashes")
            size = 64 * math.ceil(SPARSENESS * len(first) / 64)
            at = cls._positions(first, second, len(levels) - 1, size)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone)
            levels.append(levels[-1] + size)
            first, second = first[~alone[at]], second[~alone[at]]
        packed = np.packbits(np.concatenate([*bits, np.zeros(64, bool)]), bitorder="little").view("<u8")
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1]
        return cls(np.array(levels), packed, ranks)

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that wasn't there."""
        found = np.full(len(first), -1, np.int64)
        left = np.arange(len(first))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:])):
            at = start + self._positions(first[left], second[left], level, end - start)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.ranks[at >> 6] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found


@dataclass
class TokenStore:
    """Where a written collection lies.

    ``shards`` has a row per shard (``shard``, ``file``, ``documents``,
    ``tokens``, ``start``: ids in all shards before it); ``index`` a row per
    bucket (``bucket``, ``slots``).
    """

    shards: DataFrame
    index: DataFrame
    buckets: int


def _hashes(key: str) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def _write_shards(ordered: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """(key, shard, number, file, tokens) of every document, after its shard is written."""
    schema = f"key {ordered.schema['key'].dataType.simpleString()}, shard int, number long, file string, tokens long"
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, number, path, payload = encoder(tokenizer), TaskContext.get().partitionId(), 0, "", None
        counts: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if payload is None:
                path = unique_path(folder, f"shard-{shard:06d}", ".ids")
                payload = write_stream(path)
                payload.write(bytes([encode.dtype().itemsize]))
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, sizes = encode.encode_all(part.column(1).to_pylist())
                payload.write(np.insert(ids, np.cumsum(sizes), end_id).astype(encode.dtype).tobytes())
                counts.append(sizes + 1)
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(n, shard, np.int32)), pa.array(np.arange(number, number + n)),
                     pa.array([path] * n), pa.array(sizes + 1)], schema=target)
                number += n
        if payload is not None:
            payload.close()
            with write_stream(path + _SIZES) as sizes_file:
                sizes_file.write(np.concatenate(counts).astype("<i8").tobytes())

    return ordered.mapInArrow(run, schema)


def _bucket_slots(runs: pa.Table) -> pa.Table:
    """One bucket of the index from its keys' runs of documents."""
    first, second = (runs.column(c).to_numpy().view(np.uint64) for c in ("first_hash", "second_hash"))
    _, own, which = np.unique(np.stack((first, second)), axis=1, return_index=True, return_inverse=True)
    table = PerfectHash.build(first[own], second[own])
    slots = table.numbers(first, second)
    by_slot = np.lexsort((runs.column("number").to_numpy(), runs.column("shard").to_numpy(), slots))
    fingerprints = np.empty(len(own), np.uint64)
    fingerprints[slots] = second
    out = io.BytesIO()
    np.savez(out, levels=table.levels, words=table.words, ranks=table.ranks, fingerprints=fingerprints,
             starts=np.searchsorted(slots[by_slot], np.arange(len(own) + 1)),
             **{c: runs.column(c).to_numpy()[by_slot] for c in ("shard", "number", "documents")})
    return pa.table({"bucket": runs.column("bucket")[:1], "slots": pa.array([out.getvalue()], pa.binary())})


def write_tokens(rows: DataFrame, key: str, text: str, tokenizer: str, end_id: int = 0) -> TokenStore:
    """Encode all texts, write them in ascending key order, and index them by key.

    Every document is its text's ids and ``end_id``; a null text counts as
    empty.  Null keys come first; repeated keys keep all their documents, in an
    order that their texts decide.  Further columns are ignored.
    """
    spark = rows.sparkSession
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    ordered = pick(rows, key=key, text=text).repartitionByRange(*order).sortWithinPartitions(*order)
    entries = stored(_write_shards(ordered, fresh_location(spark, "token_shards"), tokenizer, end_id), "token_entries")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (entries.groupBy("shard").agg(F.first("file").alias("file"), F.count(F.lit(1)).alias("documents"),
                                           F.sum("tokens").alias("tokens"))
              .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))
    buckets = max(1, math.ceil(entries.count() / KEYS_PER_BUCKET))
    first, second = _hashes("key")
    runs = (entries.groupBy("key", "shard").agg(F.min("number").alias("number"), F.count(F.lit(1)).alias("documents"))
            .select(first.alias("first_hash"), second.alias("second_hash"), "shard", "number", "documents")
            .withColumn("bucket", F.pmod("second_hash", F.lit(buckets)).cast("int")))
    index = runs.groupBy("bucket").applyInArrow(_bucket_slots, "bucket int, slots binary")
    return TokenStore(stored(shards, "token_shard_table"), stored(index, "token_index"), buckets)


def locate(store: TokenStore, keys: DataFrame, key: str) -> DataFrame:
    """Where the documents of each distinct key lie: (key, shard, number, documents).

    ``number`` counts documents within the shard.  Keys that aren't stored have no row.
    """
    first, second = _hashes("key")
    asked = (pick(keys, key=key).distinct()
             .select("key", first.alias("first_hash"), second.alias("second_hash"))
             .withColumn("bucket", F.pmod("second_hash", F.lit(store.buckets)).cast("int")))
    schema = f"key {asked.schema['key'].dataType.simpleString()}, shard int, number long, documents long"
    target = arrow_schema(schema)

    def look_up(wanted: pa.Table, index: pa.Table) -> pa.Table:
        if not (wanted.num_rows and index.num_rows):
            return target.empty_table()
        slots = np.load(io.BytesIO(index.column("slots")[0].as_py()))
        first, second = (wanted.column(c).to_numpy().view(np.uint64) for c in ("first_hash", "second_hash"))
        at = PerfectHash(slots["levels"], slots["words"], slots["ranks"]).numbers(first, second)
        known = np.flatnonzero((at >= 0) & (slots["fingerprints"][at] == second))
        starts = slots["starts"]
        counts = starts[at[known] + 1] - starts[at[known]]
        runs = np.repeat(starts[at[known]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return pa.Table.from_arrays([wanted.column("key").take(pa.array(np.repeat(known, counts))),
                                     *(pa.array(slots[c][runs]) for c in ("shard", "number", "documents"))], schema=target)

    return asked.groupBy("bucket").cogroup(store.index.groupBy("bucket")).applyInArrow(look_up, schema)


def read_documents(store: TokenStore, keys: DataFrame, key: str, with_ids: bool = False) -> DataFrame:
    """The stored documents of the given keys, read from the payload files.

    Returns the key, ``start`` (ids of all documents before it in the whole
    store), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers) and, if asked for, the ``ids``.
    """
    tasks = max(1, store.shards.count())  # the rows are small, the ids that they stand for are not
    places = (locate(store, keys, key).join(store.shards.select("shard", "file", "start"), "shard")
              .select("key", "file", "start", "number", "documents")
              .repartitionByRange(tasks, "file", "number").sortWithinPartitions("file", "number"))
    key_type = places.schema["key"].dataType.simpleString()
    schema = f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, payload, upto, kind = "", None, np.zeros(1, np.int64), np.dtype("<u2")
        for batch in batches:
            out = []
            for name, file, base, number, documents in zip(*(c.to_pylist() for c in batch.columns)):
                if file != opened:
                    with read_stream(file + _SIZES) as sizes:
                        upto = np.concatenate(([0], np.cumsum(np.frombuffer(sizes.read(), "<i8"))))
                    opened, payload = file, io.BufferedReader(read_at(file), 1 << 20)
                    kind = np.dtype(f"<u{payload.read(1)[0]}")
                for i in range(number, number + documents):
                    payload.seek(1 + int(upto[i]) * kind.itemsize)
                    size = int(upto[i + 1] - upto[i])
                    ids = np.frombuffer(payload.read(size * kind.itemsize), kind).astype("<i4")
                    out.append((name, base + int(upto[i]), size, zlib.crc32(ids)) + (ids,) * with_ids)
                    if len(out) >= 1024:
                        yield record_batch(out, target)
                        out = []
            if out:
                yield record_batch(out, target)

    return places.mapInArrow(run, schema)


def store_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all documents and read every document back by its doc_id."""
    documents = read_table(spark, source_dir, "documents")
    store = write_tokens(documents, "doc_id", "text", default_tokenizer(), end_id=0)
    return read_documents(store, documents, "doc_id")
