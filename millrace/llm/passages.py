"""Passages that several documents share, by content-defined chunking.

A gear rolling hash over the bytes before each word decides where text is cut:
at the word with the least hash of any ``MOST_WORDS`` in a row.  The same words
are cut alike wherever they stand, and an insertion shifts only the cuts around
it.  A chunk reaches from one cut to the first that is ``min_words`` words on or
more, so chunks vary in length and overlap.  With 20 words, any 51 that two
documents share hold a whole chunk of both; shorter passages may not.

Chunks that several documents hold are found by their digests.  Each row of
such chunks lies in a shared passage, which goes on for less than ``REACH``
words at either end.  Only there are single words compared, with those of an
earlier document that holds the outer chunk and goes on alike.  The first document
that holds a passage keeps it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import arrow_schema, batch_function, pick, read_table, record_batch, stored

MIN_WORDS = 20
# Words from one cut to the next, at most.
MOST_WORDS = 14
# The rolling hash covers this many bytes.
WINDOW = 8
# A shared passage ends within so many words of its outer chunks.
REACH = 2 * MOST_WORDS
# Numbers of words beyond a chunk after which documents that go on alike are looked for.
TRIED = (1, 3, 6, 12, 20)
SLICE_BYTES = 1 << 22


@functools.cache
def gear() -> np.ndarray:
    """A fixed random number for each byte."""
    return np.array([xxhash.xxh64_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """For each byte, the sum of the last bytes' gear numbers, the one k bytes back shifted by k."""
    value, width = gear()[data], 1
    while width < WINDOW:
        further = value.copy()
        further[width:] += value[:-width] << np.uint16(width)
        value, width = further, 2 * width
    return value


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and the rolling hash before each of them."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint16)]
    for at in range(0, len(data), SLICE_BYTES):
        begin = max(0, at - WINDOW)
        part = data[begin:at + SLICE_BYTES]
        space = (part == 32) | ((part >= 9) & (part <= 13))
        first = ~space
        first[1:] &= space[:-1]
        if begin:
            first[:at - begin] = False
        words = np.flatnonzero(first)
        starts.append(words + begin)
        before = rolling_hash(part)[words - 1]
        before[words == 0] = 0  # nothing lies before the text
        hashes.append(before)
    return np.concatenate(starts), np.concatenate(hashes)


def _offsets(text: str) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, where its words start and where the text ends, in bytes and in characters, and the words' hashes."""
    data = text.encode()
    words, hashes = _words(np.frombuffer(data, np.uint8))
    offsets = np.append(words, len(data))
    if len(data) == len(text):
        return data, offsets, offsets, hashes
    at = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
    return data, offsets, at[offsets], hashes


def chunks(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, digest) of every chunk of a text, start and end in characters."""
    data, offsets, places, hashes = _offsets(text)
    n = len(hashes)
    if n < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(MOST_WORDS, n))
    cuts = np.unique(np.concatenate(([0, n], windows.argmin(axis=1) + np.arange(len(windows)))))
    closes = np.searchsorted(cuts, cuts + min_words)
    opens = cuts[closes < len(cuts)]
    ends = cuts[closes[closes < len(cuts)]]
    digest = xxhash.xxh64_intdigest
    digests = [digest(data[a:b].rstrip()) for a, b in zip(offsets[opens].tolist(), offsets[ends].tolist())]
    return places[opens], places[ends], np.array(digests, np.uint64).view(np.int64)


def steps(text: str, borders: list[int], sides: list[bool]) -> Iterator[tuple[list[int], list[int]]]:
    """For each chunk border, the words beyond it: hashes of the next 1, 2, 3, ... words, and where each ends.

    Words are taken to the right where ``sides`` is true, else to the left.
    """
    data, offsets, places, _ = _offsets(text)
    for word, right in zip(np.searchsorted(places, borders).tolist(), sides):
        hashed, found = xxhash.xxh32(), []
        beyond = range(word, min(word + REACH, len(offsets) - 1)) if right else range(word - 1, max(word - 1 - REACH, -1), -1)
        for i in beyond:
            hashed.update(data[offsets[i]:offsets[i + 1]].rstrip() + b" ")
            found.append(hashed.intdigest() - (1 << 31))
        yield found, places[np.array(beyond, np.int64) + right].tolist()


def _all_chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """(key, version, start, end, digest) of all chunks of (key, version, text)."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, version long, start int, end int, digest long"
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [chunks(t or "", min_words) for t in part.column(2).to_pylist()]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                begin, end, digests = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(1).take(owner), pa.array(begin, pa.int32()),
                                                  pa.array(end, pa.int32()), pa.array(digests)], schema=target)

    return texts.mapInArrow(run, schema)


def _all_steps(texts: DataFrame) -> DataFrame:
    """(key, version, digest, right, start, end, hashes, places) for every border in ``borders`` of (key, version, text, borders)."""
    schema = (f"key {texts.schema['key'].dataType.simpleString()}, version long, digest long, right boolean, "
              "start int, end int, hashes array<int>, places array<int>")
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, version, text, borders in zip(*(c for c in batch.columns)):
                own = borders.as_py()
                sides = [b["right"] for b in own]
                beyond = steps(text.as_py(), [b["end" if b["right"] else "start"] for b in own], sides)
                rows = [(key.as_py(), version.as_py(), b["digest"], b["right"], b["start"], b["end"], *found) for b, found in zip(own, beyond)]
                yield record_batch(rows, target)

    return texts.mapInArrow(run, schema)


def _holder(*more: str) -> Column:
    """Documents in their order, with a place in them."""
    return F.struct(F.col("key").isNotNull().alias("keyed"), "key", "version", "start", *more)


def _in_another(first: str) -> Column:
    return ~(F.col("key").eqNullSafe(F.col(f"{first}.key")) & (F.col("version") == F.col(f"{first}.version")))


def _merged(spans: DataFrame, *more: str) -> DataFrame:
    """Spans of a document that overlap or touch as one, with its first and last member and the one held first."""
    own = Window.partitionBy("key", "version").orderBy("start", "end")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    return (opened.withColumn("passage", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "version", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", "first", "end", *more)).alias("opening"),
                 F.max(F.struct("end", "start", "first", *more)).alias("closing"),
                 F.min(F.struct("first", "start", "end", *more)).alias("earliest")).drop("passage"))


def _borders(ranges: DataFrame) -> DataFrame:
    """Chunks from which to go on comparing words, in each range's own document and in the first that has the chunk.

    These are the outer chunk on either side and the one that the earliest
    document holds, which may have the whole passage but be cut otherwise.
    """
    named = ["key", "version", "digest", "right", "start", "end"]
    members = {False: ("opening", "earliest"), True: ("closing", "earliest")}
    chosen = F.array(*(F.struct(F.lit(right).alias("right"), *(F.col(f"{name}.{field}").alias(field) for field in ("start", "end", "digest", "first")))
                       for right, names in members.items() for name in names))
    both = ranges.select("key", "version", F.inline(F.array_distinct(chosen)))
    return both.select(named).unionByName(both.select("digest", "right", "first.*").select(named).distinct())


def _longer(borders: DataFrame) -> DataFrame:
    """Chunks with the words beyond a border up to which an earlier document goes on alike: (key, version, start, end, first).

    Each border is compared with the one in an earlier document that goes on
    alike for the most of ``TRIED`` words, the first such document if several do.
    """
    levels = F.filter(F.array(*map(F.lit, TRIED)), lambda n: n <= F.size("hashes"))
    tried = borders.select("border", "key", "version", "start", "digest", "right", F.explode(levels).alias("n"), "hashes").withColumn(
        "hash", F.get("hashes", F.col("n") - 1)).drop("hashes")
    same = ["digest", "right", "n", "hash"]
    first = tried.groupBy(*same).agg(F.min(_holder("border")).alias("first"))
    partners = (tried.join(first, same).filter(_in_another("first")).groupBy("border")
                .agg(F.max(F.struct("n", "first.border")).alias("found")).select("border", F.col("found.border").alias("partner")))
    other = borders.select(F.col("border").alias("partner"), F.col("hashes").alias("other_hashes"), F.col("places").alias("other_places"), _holder().alias("first"))
    met = borders.join(partners, "border").join(other, "partner")
    # Each hash covers all words up to its own, so equal ones come first.
    alike = met.withColumn("n", F.size(F.filter(F.zip_with("hashes", "other_hashes", lambda x, y: x == y), lambda same: same)))
    place, other_place = (F.get(name, F.col("n") - 1) for name in ("places", "other_places"))
    begin = F.when(F.col("right"), F.col("first.start")).otherwise(other_place)
    return alike.select("key", "version", F.when(F.col("right"), F.col("start")).otherwise(place).alias("start"),
                        F.when(F.col("right"), place).otherwise(F.col("end")).alias("end"),
                        F.col("first").withField("start", begin).alias("first"))


def repeated_passages(rows: DataFrame, key: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    One row per passage: the key, ``version`` (hash of the text it lies in),
    ``start`` and ``end`` in characters, and where the first holder has the
    beginning of the passage: ``first_<key>`` and ``first_start``.  Documents
    are ordered by key, nulls first, then by their text's hash.  Repeats within
    one document don't count, and neither do rows that are equal in key and
    text.  Null and short texts have no passages.
    """
    texts = pick(rows, key=key, text=text).select("key", F.xxhash64("text").alias("version"), "text")
    found = _all_chunks(texts, min_words)  # computed twice, which costs less than storing every chunk
    again = stored(found.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest"), "repeated_digests")
    held = stored(found.join(again, "digest"), "repeated_chunks")
    # Stored, so that the join's tasks can be split where one chunk is very common.
    first = stored(held.groupBy("digest").agg(F.min(_holder("end")).alias("first")), "first_holders")
    later = held.join(first, "digest").filter(_in_another("first"))
    ranges = stored(_merged(later, "digest"), "passage_ranges")
    borders = (_borders(ranges).groupBy(F.col("key").alias("of"), F.col("version").alias("of_version"))
               .agg(F.collect_set(F.struct("digest", "right", "start", "end")).alias("borders")))
    near = texts.join(borders, (F.col("version") == F.col("of_version")) & F.col("key").eqNullSafe(F.col("of")))
    beyond = stored(_all_steps(near.select("key", "version", "text", "borders"))
                    .withColumn("border", F.monotonically_increasing_id()), "passage_borders")
    known = ranges.select("key", "version", "start", "end", F.col("opening.first").dropFields("end").alias("first"))
    return (_merged(known.unionByName(_longer(beyond)))
            .select(F.col("key").alias(key), "version", "start", "end", F.col("opening.first.key").alias(f"first_{key}"),
                    F.col("opening.first.start").alias("first_start")))


def without_spans(text: str, spans: str) -> Column:
    """The text column without the character ranges that an array column of (start, end) names."""
    def cut(value: str | None, spans: list[dict] | None) -> str | None:
        if value is None or not spans:
            return value
        at, kept = 0, []
        for span in sorted(spans, key=lambda s: s["start"]):
            kept.append(value[at:span["start"]])
            at = span["end"]
        return "".join([*kept, value[at:]])

    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        parts = [pa.array(map(cut, texts[at:at + 256].to_pylist(), ranges[at:at + 256].to_pylist()), pa.string())
                 for at in range(0, max(1, len(texts)), 256)]
        return pa.concat_arrays(parts)

    return batch_function(run, "string", text, spans)


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that documents share with an earlier document, over all documents."""
    return repeated_passages(read_table(spark, source_dir, "documents"), "doc_id", "text").drop("version")
