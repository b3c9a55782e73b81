"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of every prefix, modulo two
primes.  Two entries give the hash of any span, so spans of any texts compare in
constant time, and binary search finds how far two texts agree from given
places.  A text made of pieces of others gets its hashes from their arrays.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import arrow_schema, pick, read_table, record_batch, stored, text_or_empty

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (911_382_323, 972_663_749)
# Behind a difference, texts are compared so many characters further on, shifted by up to ``SHIFT``; ``AGREED`` must be equal.
DISTANCES = (32, 96)
SHIFT = 16
AGREED = 16
SHIFTS = sorted(range(-SHIFT, SHIFT + 1), key=abs)


@functools.cache
def _powers(prime: int, base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of a base; ``size`` is a power of two."""
    if size == 1:
        return np.ones(1, np.int64)
    half = _powers(prime, base, size // 2)
    return np.concatenate((half, half * (int(half[-1]) * base % prime) % prime))


def powers(which: int, most: int) -> np.ndarray:
    """At least the powers 0 to ``most`` of one of the bases."""
    return _powers(PRIMES[which], BASES[which], 1 << max(16, most.bit_length()))


class Hashed:
    """A text with its prefix arrays."""

    def __init__(self, text: str) -> None:
        self.text, self.size = text, len(text)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.arrays = []
        for which, prime in enumerate(PRIMES):
            sums = np.zeros(self.size + 1, np.int64)
            np.cumsum((points + np.int64(1)) * powers(which, self.size)[:self.size] % prime, out=sums[1:])
            self.arrays.append((sums % prime).astype(np.uint32))

    def prefix(self, size: int, which: int) -> int:
        return int(self.arrays[which][size])


class Joined:
    """The first ``left`` characters of one text and the first ``right`` of another."""

    def __init__(self, first: Hashed, left: int, second: Hashed, right: int) -> None:
        self.first, self.left, self.second, self.size = first, left, second, left + right

    def prefix(self, size: int, which: int) -> int:
        if size <= self.left:
            return self.first.prefix(size, which)
        moved = self.second.prefix(size - self.left, which) * int(powers(which, self.left)[self.left])
        return (self.first.prefix(self.left, which) + moved) % PRIMES[which]


Text = Hashed | Joined


def same_span(a: Text, i: int, b: Text, j: int, size: int) -> bool:
    """Whether ``size`` characters of ``a`` from i on equal those of ``b`` from j on."""
    for which, prime in enumerate(PRIMES):
        left = a.prefix(i + size, which) - a.prefix(i, which)
        right = b.prefix(j + size, which) - b.prefix(j, which)
        if i != j:  # a span's hash carries the power of its start
            shift = int(powers(which, abs(i - j))[abs(i - j)])
            left, right = (left, right * shift) if i > j else (left * shift, right)
        if (left - right) % prime:
            return False
    return True


def _farthest(most: int, agree: Callable[[int], bool]) -> int:
    """The largest size up to ``most`` that agrees, given that all smaller ones do too."""
    known, ahead = 0, 1
    while ahead <= most and agree(ahead):
        known, ahead = ahead, 2 * ahead
    beyond = min(ahead, most + 1)
    while beyond - known > 1:
        middle = (known + beyond) // 2
        known, beyond = (middle, beyond) if agree(middle) else (known, middle)
    return known


def common_extension(a: Text, b: Text, from_end: bool = False, i: int = 0, j: int = 0) -> int:
    """How many characters two texts share from i and j on, or at their ends behind i and j."""
    most = min(a.size - i, b.size - j)
    if from_end:
        return _farthest(most, lambda size: same_span(a, a.size - size, b, b.size - size, size))
    return _farthest(most, lambda size: same_span(a, i, b, j, size))


def next_agreement(a: Text, i: int, b: Text, j: int) -> tuple[int, int] | None:
    """Places behind i and j from which two texts agree again."""
    for distance in DISTANCES:
        for shift in SHIFTS:
            x, y = i + distance, j + distance + shift
            if x + AGREED <= a.size and y + AGREED <= b.size and same_span(a, x, b, y, AGREED):
                return x, y
    return None


def shared_characters(a: Text, b: Text) -> int:
    """Characters that two texts have in common, in order, over edits that are not too long.

    After each difference a place further on is looked for where the texts agree
    again.  The common part is followed back to the difference and on to the next
    one.  Behind the last difference so bridged, their common end counts.
    """
    i = j = shared = 0
    while True:
        ahead = common_extension(a, b, i=i, j=j)
        i, j, shared = i + ahead, j + ahead, shared + ahead
        found = next_agreement(a, i, b, j)
        if not found:
            return shared + common_extension(a, b, True, i, j)
        x, y = found
        shared += _farthest(min(x - i, y - j), lambda size: same_span(a, x - size, b, y - size, size))
        i, j = x, y


def likeness(a: Text, b: Text) -> float:
    """The share of the longer text that both have in common."""
    return shared_characters(a, b) / max(a.size, b.size) if max(a.size, b.size) else 1.0


def fingerprint(text: Text) -> str:
    """Length and both hashes of the whole text, in hexadecimal."""
    return f"{text.size:x}-{text.prefix(text.size, 0):08x}{text.prefix(text.size, 1):08x}"


def _compared(own: Hashed, following: Hashed) -> tuple:
    """What is reported of a text, given the one after it."""
    kept = own.size - own.size // 2
    taken = min(own.size // 2, following.size)
    edited = Joined(own, kept, following, taken)
    digest = hashlib.sha256((own.text[:kept] + following.text[:taken]).encode("utf-8", "surrogatepass"))
    return (own.size, digest.hexdigest(), fingerprint(own), fingerprint(edited), likeness(own, edited), likeness(own, following))


_REPORT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def compare_neighbours(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprint every text and an edited one, and say how alike they are.

    The edited text has its last half (rounded down) replaced by the first as
    many characters, or all, of the next document in descending order of the
    key; the first document follows the last.  Returns the key, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``: likeness from 0 to 1 to the edited and the next text.

    A null text counts as empty.  Null keys come last, and equal keys follow
    each other by a hash of their texts.  Further columns are ignored.
    """
    order = [F.col("key").desc_nulls_last(), F.xxhash64("text")]
    ordered = (pick(rows, key=key, text=text).withColumn("text", text_or_empty("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    kind = ordered.schema["key"].dataType.simpleString()
    schema = f"key {kind}, {_REPORT}, part int, edge string, text string"
    target = arrow_schema(schema)
    nothing = (None,) * 6

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reports of all documents but a partition's last; its first and last texts go along."""
        part, before, out = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1)):
                name, here = name.as_py(), Hashed(value.as_py())
                if before is None:
                    out.append((name, *nothing, part, "first", here.text))
                else:
                    out.append((before[0], *_compared(before[1], here), None, None, None))
                before = name, here
                if len(out) >= 4096:
                    yield record_batch(out, target)
                    out = []
        if before is not None:
            out.append((before[0], *nothing, part, "last", before[1].text))
            yield record_batch(out, target)

    walked = stored(ordered.mapInArrow(walk, schema), "neighbour_reports")
    first = walked.filter("edge = 'first'").select("part", F.col("text").alias("following"))
    last = walked.filter("edge = 'last'").select("key", "part", "text")
    parts = first.select("part")
    everywhere = Window.orderBy("part")  # one row per partition
    after = parts.select(F.col("part").alias("of"), F.coalesce(
        F.lead("part").over(everywhere), F.min("part").over(everywhere)).alias("part"))
    seams = last.join(after, last["part"] == after["of"]).select("key", "text", after["part"]).join(first, "part")
    seam_schema = f"key {kind}, {_REPORT}"
    seam_target = arrow_schema(seam_schema)

    def join_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(name, *_compared(Hashed(own), Hashed(following)))
                   for name, own, following in zip(*(c.to_pylist() for c in batch.columns))]
            if out:
                yield record_batch(out, seam_target)

    inner = walked.filter("edge is null").drop("part", "edge", "text")
    ends = seams.select("key", "text", "following").mapInArrow(join_ends, seam_schema)
    return inner.unionByName(ends).withColumnRenamed("key", key)


def compare_neighbour_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_neighbours(read_table(spark, source_dir, "documents"), "doc_id", "text")
