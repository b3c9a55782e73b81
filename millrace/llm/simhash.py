"""Near-duplicate groups by 64-bit similarity hashes.

Two texts are linked if their fingerprints differ in at most ``distance`` bits;
groups are the connected components of these links.

Search follows the generalised pigeonhole principle.  The bits are split into
partitions, correlated bits together, and each partition gets a threshold of
its own so that the thresholds sum to ``distance`` - partitions + 1.  Then any
linked pair lies within the threshold in at least one partition.  Bit
statistics of all fingerprints estimate how many candidates each threshold
brings, and dynamic programming takes the cheapest allotment.

Fingerprints that meet another one in some partition are verified: two of them
are within ``distance`` bits exactly if some value lies within half of it from
both.  Every value's neighbours are linked to one of them, so groups of
thousands of near copies need no list of all their pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import batch_function, pick, read_table, stored
from millrace.operators.graph import connected_components

BITS = 64
SEED = 42
# Bytes of a text handled at once; longer texts go on where the last words ended.
SLICE_BYTES = 1 << 22
# What verifying one candidate costs, in keys that a probe sends.
CANDIDATE_COST = 2 * BITS


def _word_runs(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in runs; each run begins with the last ``overlap`` words of the one before."""
    words: list[bytes] = []
    rest, at = b"", 0
    while at < len(data) or at == 0:
        part = rest + data[at:at + SLICE_BYTES]
        at += SLICE_BYTES
        found = part.split()
        rest = b""
        if at < len(data) and found and not part[-1:].isspace():
            rest = found.pop()  # it may go on in the next slice
        words = words[max(0, len(words) - overlap):] + found
        yield words
        if at >= len(data):
            return


def fingerprint(text: str | None, shingle: int) -> int:
    """The similarity hash of one whole text, as an unsigned number.

    A-Z count as lower case, white space is ASCII's.  A bit is set if more than
    half of the hashed shingles have it; a text of fewer words is one shingle,
    and one without words has fingerprint zero.
    """
    counts, total = np.zeros(BITS, np.int64), 0
    digest = xxhash.xxh64_intdigest
    for words in _word_runs((text or "").encode().lower(), shingle - 1):
        if len(words) < shingle:
            short = words
            continue
        short = None
        joined = b" ".join(words)
        ends = list(itertools.accumulate((len(w) + 1 for w in words), initial=0))
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(ends, ends[shingle:])], "<u8")
        total += len(hashes)
        for at in range(0, len(hashes), 255 * 256):
            part = hashes[at:at + 255 * 256]
            rows = np.zeros((-(-len(part) // 255) * 255, 8), np.uint8)
            rows[:len(part)] = part.view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(-1, 255, BITS)
            counts += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    if not total:
        return digest(b" ".join(short), SEED) if short else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle: int) -> Column:
    """The fingerprints of a text column as signed 64-bit integers."""
    def run(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return batch_function(run, "long", text)


@dataclass(frozen=True)
class Partition:
    """Some of the fingerprint's bits and the distance within which they are probed."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: tuple[int, ...] | range, most: int) -> list[tuple[int, int]]:
    """(mask, number of bits) of every change of at most ``most`` of the bits."""
    return [(_signed(sum(1 << b for b in chosen)), n)
            for n in range(most + 1) for chosen in itertools.combinations(bits, n)]


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each two bits are both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float64)
            both += (bits.T @ bits).astype(np.int64)
            n += len(bits)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n))], ["cell", "n"])

    cells = fingerprints.select("fingerprint").mapInArrow(count, "cell long, n long")
    found = dict(cells.groupBy("cell").agg(F.sum("n")).collect())  # 4,097 rows for any input
    return found.get(BITS * BITS, 0), np.array([found.get(i, 0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def correlated_groups(n: int, both: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Split the bits into groups of near equal size, each grown by its most correlated bit."""
    share = both / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, out = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        start = max(left, key=lambda b: (max((alike[b, c] for c in left), default=0), -b))
        group = [start]
        left.remove(start)
        while len(group) < size:
            best = max(left, key=lambda b: (alike[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        out.append(tuple(sorted(group)))
    return out


def _expected_cost(n: int, set_share: np.ndarray, bits: tuple[int, ...], threshold: int) -> float:
    """Keys sent and candidates met per fingerprint, for bits that differ independently."""
    if threshold < 0:
        return 0.0
    chance = np.zeros(threshold + 1)  # of so many differing bits between two fingerprints
    chance[0] = 1.0
    for b in bits:
        differ = 2 * set_share[b] * (1 - set_share[b])
        chance = chance * (1 - differ) + np.concatenate(([0], chance[:-1])) * differ
    return sum(math.comb(len(bits), i) for i in range(threshold + 1)) + CANDIDATE_COST * min(1.0, n * chance.sum())


def allot_thresholds(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest threshold per partition with the given sum, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for choices in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for (done, (cost, chosen)), (t, more) in itertools.product(best.items(), choices.items()):
            if done + t not in step or cost + more < step[done + t][0]:
                step[done + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def plan_partitions(n: int, both: np.ndarray, distance: int, count: int = 2) -> list[Partition]:
    """``count`` partitions, with the thresholds of least expected work for ``n`` fingerprints.

    Two halves of 32 bits stay selective up to billions of fingerprints; more
    partitions send fewer keys, but their candidates grow with the square of ``n``.
    """
    share = np.diag(both) / max(n, 1)
    count = min(count, distance + 1)
    groups = correlated_groups(n, both, count)
    costs = [{t: _expected_cost(n, share, g, t) for t in range(-1, distance + 1)} for g in groups]
    _, thresholds = allot_thresholds(costs, distance - count + 1)
    return [Partition(g, t) for g, t in zip(groups, thresholds) if t >= 0]


def _each(fingerprint: Column, flips: list[tuple[int, int]]) -> Column:
    """An array of (value, changed) for every change of bits."""
    return F.transform(F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("changed")) for m, n in flips)),
                       lambda f: F.struct(fingerprint.bitwiseXOR(f["mask"]).alias("value"), f["changed"].alias("changed")))


def candidates(fingerprints: DataFrame, partitions: list[Partition]) -> DataFrame:
    """The fingerprints that come within the threshold of another one in some partition."""
    probes = None
    for i, part in enumerate(partitions):
        own = F.col("fingerprint").bitwiseAND(F.lit(part.mask).cast("long"))
        sent = (fingerprints.select("fingerprint", F.explode(_each(own, _flips(part.bits, part.threshold))).alias("key"))
                .select("fingerprint", F.lit(i).alias("part"), "key.value", "key.changed"))
        probes = sent if probes is None else probes.unionByName(sent)
    # Few values are met twice.  Stored first, their size is known, and a small table spares the probes a shuffle.
    met = (probes.groupBy("part", "value")
           .agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"), F.min("changed").alias("changed"))
           .filter((F.col("least") != F.col("most")) & (F.col("changed") == 0)).select("part", "value"))
    return probes.join(stored(met, "met_values"), ["part", "value"], "left_semi").select("fingerprint").distinct()


def links(found: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between fingerprints within ``distance`` bits that connect all such pairs."""
    near, far = distance // 2, distance - distance // 2
    around = found.select("fingerprint", F.explode(_each(F.col("fingerprint"), _flips(range(BITS), far))).alias("key"))
    around = around.select("fingerprint", "key.value", "key.changed")
    hubs = (around.groupBy("value")
            .agg(F.min(F.when(F.col("changed") <= near, F.col("fingerprint"))).alias("hub"),
                 F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
            .filter(F.col("hub").isNotNull() & (F.col("least") != F.col("most"))).select("value", "hub"))
    return (around.join(stored(hubs, "fingerprint_hubs"), "value").filter(F.col("fingerprint") != F.col("hub"))
            .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct())


def group_fingerprints(rows: DataFrame, distance: int) -> DataFrame:
    """Each distinct fingerprint's group: (fingerprint, component, component_id).

    ``rows`` has (key, fingerprint) and should be stored, as it is read more
    than once.  ``component`` is the group's smallest fingerprint, and
    ``component_id`` its smallest key that isn't null.
    """
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct_fingerprints")
    partitions = plan_partitions(*bit_statistics(distinct), distance)
    joined = connected_components(stored(links(candidates(distinct, partitions), distance), "fingerprint_links"))
    labelled = (distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    least = labelled.groupBy("component").agg(F.min("key").alias("component_id"))
    return labelled.join(least, "component").select("fingerprint", "component", "component_id")


def near_duplicates(rows: DataFrame, key: str, text: str, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns the key, ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest key of the group.  Texts without words, null
    included, have fingerprint zero and are grouped like any other.  Repeated
    rows keep a row each; further columns are ignored.
    """
    marked = stored(pick(rows, key=key, text=text).select("key", fingerprint_column("text", shingle).alias("fingerprint")),
                    "fingerprints")
    return marked.join(group_fingerprints(marked, distance), "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"), "doc_id", "text")
