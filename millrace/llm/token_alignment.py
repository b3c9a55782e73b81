"""Which tokens of one tokenizer match which of another, over a whole collection.

Both tokenizers cut the same bytes.  Every token points to the farthest token
of the other side that it overlaps, or to itself if none ends later.  Replacing
each pointer by its target's pointer doubles the distance covered, so a few
vectorised steps lead every token to the last one of its group: the groups are
the shortest stretches where both sides start and end together.

How often an id pair overlaps in the whole collection says which match is the
usual one.  Documents are summed up in blocks of bounded size, and each block
asks once for every pair it holds, so a very common pair is no busier than others.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import arrow_schema, pick, read_table, stored
from millrace.llm.tokens import SPACE_MARK, JsonEncoder, TextEncoder, default_tokenizer, encoder, word_slices

# Characters aligned at once, and those summed up in one block.
PART_CHARS = 1 << 20
BLOCK_CHARS = 1 << 25
# A pair is one number: the first id times this, plus the second id.
PAIR_BASE = 1 << 20

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def token_bytes(encode: TextEncoder) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all entries in a row, and where each id's start; the last number is where all end."""
    if isinstance(encode, JsonEncoder):
        value = {letter: byte for byte, letter in encode.letters.items()}
        entries = [b""] * encode.tokenizer.get_vocab_size()
        for entry, i in encode.tokenizer.get_vocab().items():
            entries[i] = bytes(value[c] for c in entry) if value.keys() >= set(entry) else entry.encode()
    else:
        model = encode.processor
        entries = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                   model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in range(model.get_piece_size())]
    return np.frombuffer(b"".join(entries), np.uint8), np.concatenate(([0], np.cumsum([*map(len, entries)])))


@functools.cache
def _decimals(size: int) -> np.ndarray:
    """Each number below ``size`` as eight bytes: its digits, filled up with zero bytes."""
    return np.array([b"%d" % i for i in range(size)], "S8")


def terminals(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either side, the last b token of its group.

    ``a_ends`` and ``b_ends`` are the byte offsets where tokens end; both cut
    the same bytes.
    """
    first_a = len(b_ends)  # nodes: all b tokens, then all a tokens
    own = np.arange(first_a)
    over = np.searchsorted(a_ends, b_ends)
    target = np.concatenate((np.where(a_ends[over] > b_ends, over + first_a, own), np.searchsorted(b_ends, a_ends)))
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target[first_a:], target[:first_a]
        target = further


@dataclass
class _Summary:
    """What the parts of a document have added up to."""

    key: object
    counts: np.ndarray = field(default_factory=lambda: np.zeros(len(COUNTS), np.int64))
    digest: object = None
    pairs: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)
    differs: bool = False

    def add(self, counts: np.ndarray, groups: memoryview, pairs: np.ndarray, times: np.ndarray) -> None:
        if self.digest is None:
            self.digest = hashlib.sha256()
        else:
            self.digest.update(b";")
        self.digest.update(groups)
        self.counts = self.counts + counts
        self.pairs.append(pairs)
        self.times.append(times)

    def clear(self) -> None:
        """The tokens of one side don't spell the text: it counts as one without tokens."""
        self.__init__(self.key, differs=True)


class Aligner:
    """Aligns texts under two tokenizer files; both must encode word by word."""

    def __init__(self, first: str, second: str) -> None:
        self.sides = [encoder(first), encoder(second)]
        if not all(e.by_piece for e in self.sides):
            raise ValueError("both tokenizers must cut texts at spaces before they merge characters")
        self.entries = [token_bytes(e) for e in self.sides]

    def _spelled(self, side: int, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Where the tokens end, and the bytes they spell."""
        data, starts = self.entries[side]
        sizes = starts[ids.astype(np.int64) + 1] - starts[ids]
        ends = np.cumsum(sizes)
        return ends, data[np.repeat(starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()

    def add(self, parts: list[tuple[_Summary, str]]) -> None:
        """Align parts of texts and add each to its document's summary."""
        found = [e.encode_all((text for _, text in parts), prefix="") for e in self.sides]
        spelled = [self._spelled(side, ids) for side, (ids, _) in enumerate(found)]
        stops = [np.cumsum(sizes) for _, sizes in found]
        data, at, good = [text.encode() for _, text in parts], [0, 0], []
        for i, own in enumerate(data):
            same = True
            for side, (ends, all_bytes) in enumerate(spelled):
                end = int(ends[stops[side][i] - 1]) if stops[side][i] else 0
                same &= all_bytes[at[side]:end] == own
                at[side] = end
            good.append(same)
            if not same:
                parts[i][0].clear()
        keep = np.array(good)
        if not keep.any():
            return
        (a, b), sizes = zip(*((ids[np.repeat(keep, n)], n[keep]) for ids, n in found))
        if all(good):
            a_ends, b_ends = spelled[0][0], spelled[1][0]
        else:
            a_ends, b_ends = self._spelled(0, a)[0], self._spelled(1, b)[0]
        self._align([part[0] for part, same in zip(parts, good) if same], a, b, a_ends, b_ends, *map(np.cumsum, sizes))

    def _align(self, owners: list[_Summary], a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
               a_stops: np.ndarray, b_stops: np.ndarray) -> None:
        last_of_a, last_of_b = terminals(a_ends, b_ends)
        closes = last_of_b == np.arange(len(b))  # b tokens that end a group
        number = np.cumsum(closes) - 1
        a_group, b_group = number[last_of_a], number[last_of_b]
        # Written out, a group has its a tokens, then its b tokens.
        last_b = np.flatnonzero(closes)
        a_upto = np.cumsum(np.bincount(a_group))
        a_place = np.arange(len(a)) + np.concatenate(([0], last_b + 1))[a_group]
        b_place = np.arange(len(b)) + a_upto[b_group]
        written = np.zeros(len(a) + len(b), "S8")
        decimals = _decimals(max(len(starts) - 1 for _, starts in self.entries))
        written[a_place], written[b_place] = decimals[a], decimals[b]
        letters = written.view(np.uint8).reshape(-1, 8)
        letters[:, 7] = ord(",")
        letters[a_place[a_upto - 1], 7] = ord("|")
        letters[b_place[last_b], 7] = ord(";")
        shown = letters != 0
        upto = np.cumsum(np.count_nonzero(shown, axis=1))[a_stops + b_stops - 1]
        line = memoryview(letters[shown].tobytes())
        # Between two neighbouring ends of either side lies one link.
        ends = np.union1d(a_ends, b_ends)
        linked_a, linked_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        owner = np.searchsorted(b_stops, linked_b, "right")
        links, times = np.unique((owner << 40) + a[linked_a].astype(np.int64) * PAIR_BASE + b[linked_b], return_counts=True)
        first = np.searchsorted(links, np.arange(len(owners) + 1) << 40)
        links &= (1 << 40) - 1
        groups = np.diff(number[b_stops - 1] + 1, prepend=0)
        counts = np.stack([np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0), groups,
                           np.bincount(owner, minlength=len(owners))], axis=1)
        begin = 0
        for i, summary in enumerate(owners):
            if not summary.differs:
                own = slice(first[i], first[i + 1])
                summary.add(counts[i], line[begin:upto[i] - 1], links[own], times[own])
            begin = upto[i]


@functools.lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """One aligner per worker process and pair of files."""
    return Aligner(first, second)


def _blocks(rows: Iterable[tuple[object, str | None]], align: Aligner) -> Iterator[list[_Summary]]:
    """Summaries of all rows, in blocks of texts of about ``BLOCK_CHARS``."""
    block: list[_Summary] = []
    parts: list[tuple[_Summary, str]] = []
    waiting = total = 0
    for key, text in rows:
        block.append(_Summary(key))
        for part in word_slices(" " + text if text else "", PART_CHARS):
            parts.append((block[-1], part))
            waiting += len(part)
            if waiting >= PART_CHARS:
                align.add(parts)
                parts, total, waiting = [], total + waiting, 0
        if total >= BLOCK_CHARS:
            if parts:
                align.add(parts)
            yield block
            block, parts, total, waiting = [], [], 0, 0
    if parts:
        align.add(parts)
    if block:
        yield block


def _lists(values: list[np.ndarray], sizes: list[int], kind: pa.DataType) -> pa.Array:
    flat = np.concatenate([np.empty(0, np.int64), *values])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(flat, kind))


def align_tokens(rows: DataFrame, key: str, text: str, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers match in every text, one row per row of ``rows``.

    ``first`` and ``second`` are tokenizer files.  Both encode the text with a
    space before it; strings of special tokens are ordinary text.  The result
    has the key, the tokens of either side ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` (pairs of overlapping tokens), ``n_best`` (links whose id pair
    overlaps more often in the whole collection than any other pair with the
    same second id, ties included), ``count_sum`` (the sum over links of how
    often their id pair overlaps in the collection) and ``groups_sha256``, the
    hash of all groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens: their numbers are 0 and the hash is
    an empty string.  So are those of texts that the tokens of either side
    don't spell exactly.  Null and repeated keys are kept as they are; further
    columns are ignored.
    """
    chosen = pick(rows, key=key, text=text)
    key_type = chosen.schema["key"].dataType.simpleString()
    outcome = f"key {key_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string"
    schema = f"{outcome}, block long, pairs array<int>, times array<int>, dictionary array<long>, uses array<long>"
    target = arrow_schema(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((k.as_py(), t.as_py()) for batch in batches for k, t in zip(batch.column(0), batch.column(1)))
        block = TaskContext.get().partitionId() << 32
        for summaries in _blocks(texts, aligner(first, second)):
            pairs = [p for s in summaries for p in s.pairs]
            times = [t for s in summaries for t in s.times]
            sizes = [sum(map(len, s.pairs)) for s in summaries]
            dictionary, places = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]), return_inverse=True)
            uses = np.bincount(places, np.concatenate([np.empty(0), *times]), len(dictionary)).astype(np.int64)
            alone = [len(dictionary)] + [0] * (len(summaries) - 1)  # the block's first row has its pairs
            counts = np.stack([s.counts for s in summaries], axis=1)
            yield pa.RecordBatch.from_arrays([
                pa.array([s.key for s in summaries], target.field("key").type), *map(pa.array, counts),
                pa.array([s.digest.hexdigest() if s.digest else "" for s in summaries]),
                pa.array(np.full(len(summaries), block)), _lists([places], sizes, pa.int32()),
                _lists(times, sizes, pa.int32()), _lists([dictionary], alone, pa.int64()),
                _lists([uses], alone, pa.int64())], schema=target)
            block += 1

    summed = stored(chosen.mapInArrow(summarise, schema), "aligned_documents")
    pairs = (summed.filter(F.size("dictionary") > 0)
             .select("block", F.posexplode(F.arrays_zip("dictionary", "uses")).alias("place", "entry"))
             .select("block", "place", F.col("entry.dictionary").alias("pair"), F.col("entry.uses").alias("uses")))
    counts = stored(pairs.groupBy("pair").agg(F.sum("uses").alias("count")), "aligned_pairs")
    second_id = (F.col("pair") % PAIR_BASE).alias("second_id")
    highest = counts.groupBy(second_id).agg(F.max("count").alias("highest"))
    scored = (counts.select("*", second_id).join(highest, "second_id")
              .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    asked = pairs.drop("uses").join(scored, "pair").drop("pair")

    def score(documents: pa.Table, entries: pa.Table) -> pa.Table:
        count, best = np.zeros((2, entries.num_rows), np.int64)
        place = entries["place"].to_numpy()
        count[place], best[place] = entries["count"].to_numpy(), entries["best"].to_numpy()
        lists = documents["pairs"].combine_chunks()
        at, times = lists.flatten().to_numpy(), documents["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        upto = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        sums = [np.diff(np.concatenate(([0], np.cumsum(value[at] * times)))[upto]) for value in (best, count)]
        kept = documents.select([f.name for f in result])
        return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    result = arrow_schema(outcome)
    asked = asked.select(F.col("block").alias("of"), "place", "count", "best")
    scores = (summed.drop("dictionary", "uses").groupBy("block").cogroup(asked.groupBy("of"))
              .applyInArrow(score, f"{outcome}, n_best long, count_sum long"))
    return scores.select(F.col("key").alias(key), *COUNTS, "n_best", "count_sum", "groups_sha256")


def align_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level tokens against sentencepiece tokens, over all documents."""
    return align_tokens(read_table(spark, source_dir, "documents"), "doc_id", "text",
                        default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))
