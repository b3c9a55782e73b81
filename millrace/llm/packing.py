"""Packing of documents into fixed-length token sequences, in their order.

The token stream of each input partition is cut into windows of at most
``length`` tokens.  Cuts fall between documents, after sentences, or, where
neither comes for a while, every few tokens.  Dynamic programming picks the
cuts with the least padding plus penalties for cutting inside documents:

    cost(j) = penalty(j) + min over i of cost(i) + length - (position(j) - position(i))

where i runs over the cuts at most ``length`` tokens before j.  A monotone
queue holds the candidates for i, so each possible cut enters and leaves once.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.tables import arrow_schema, pick, read_table, record_batch
from millrace.llm.tokens import default_tokenizer, encoder

# What a cut costs, in tokens of padding that would be as bad.
SENTENCE_PENALTY = 16
FORCED_PENALTY = 64
# Tokens without a natural cut after which one is offered anyway.
FORCED_STRIDE = 32
# Tokens planned together; the last window of a block is planned again with the next.
BLOCK_TOKENS = 1 << 20

_SENTENCE_END = re.compile(r"""[.!?。！？]["'”’)\]]*\s*\Z|\n""")


@functools.lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each id of a tokenizer, whether its text ends a sentence or a line."""
    tokenizer = encoder(path).tokenizer
    size = tokenizer.get_vocab_size()
    texts = tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    return np.array([bool(_SENTENCE_END.search(t)) for t in texts])


def possible_cuts(inner: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted cut positions from 0 to the stream's end, and each one's penalty.

    ``inner`` are positions after sentences, ``ends`` those after documents.
    Wider gaps get forced cuts every ``FORCED_STRIDE`` tokens.  In gaps of more
    than ``length`` tokens further ones are counted from both sides, so that
    full windows fit against either neighbour.
    """
    positions = np.unique(np.concatenate(([0], inner, ends)))
    stride = min(FORCED_STRIDE, length)
    wide = np.flatnonzero(np.diff(positions) > stride)
    forced = [cuts for left, right in zip(positions[wide], positions[wide + 1])
              for cuts in (np.arange(left + stride, right, stride),
                           np.arange(left + length, right, length), np.arange(right - length, left, -length))]
    if forced:
        positions = np.unique(np.concatenate((positions, *forced)))
    penalties = np.full(len(positions), FORCED_PENALTY, np.int64)
    penalties[np.isin(positions, inner, assume_unique=False)] = SENTENCE_PENALTY
    penalties[np.isin(positions, ends)] = 0
    return positions, penalties


def best_cuts(positions: Iterable[int], penalties: Iterable[int], length: int) -> list[int]:
    """The chosen cut positions, the first and last included."""
    at = list(positions)
    cost = [0] * len(at)
    came = [0] * len(at)
    waiting: deque[int] = deque([0])  # candidates; cost + position rises from left to right
    for j, penalty in enumerate(penalties):
        if j == 0:
            continue
        here = at[j]
        while at[waiting[0]] < here - length:
            waiting.popleft()
        i = waiting[0]
        came[j] = i
        cost[j] = total = cost[i] + at[i] + length - here + penalty
        total += here
        while waiting and cost[waiting[-1]] + at[waiting[-1]] >= total:
            waiting.pop()
        waiting.append(j)
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(came[chosen[-1]])
    return [at[i] for i in reversed(chosen)]


@dataclass
class _Document:
    """A document of the stream: its key, its ids, and how many are packed."""

    key: object
    ids: np.ndarray
    packed: int = 0


def _windows(documents: Iterable[_Document], breaks: np.ndarray, length: int) -> Iterator[list[tuple[_Document, int, int]]]:
    """Windows as lists of (document, start, length), in stream order."""
    open_documents: list[_Document] = []
    waiting = 0

    def plan(last: bool) -> Iterator[list[tuple[_Document, int, int]]]:
        nonlocal open_documents, waiting
        ids = np.concatenate([d.ids[d.packed:] for d in open_documents])
        ends = np.cumsum([len(d.ids) - d.packed for d in open_documents])
        cuts = best_cuts(*map(np.ndarray.tolist, possible_cuts(np.flatnonzero(breaks[ids]) + 1, ends, length)), length)
        at = 0
        for start, end in zip(cuts, cuts[1:] if last else cuts[1:-1]):
            window, room = [], end - start
            while room:
                document = open_documents[at]
                take = min(room, len(document.ids) - document.packed)
                window.append((document, document.packed, take))
                document.packed += take
                room -= take
                at += document.packed == len(document.ids)
            yield window
        open_documents = open_documents[at:]
        waiting = sum(len(d.ids) - d.packed for d in open_documents)

    for document in documents:
        open_documents.append(document)
        waiting += len(document.ids)
        if waiting >= BLOCK_TOKENS:
            yield from plan(last=False)
    if open_documents:
        yield from plan(last=True)


def pack(rows: DataFrame, key: str, text: str, tokenizer: str, length: int = 2048,
         end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Each document is its text's ids and ``end_id``; a null text counts as
    empty.  The result has one row per piece: the key, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and, if asked for, the ``ids``.  Pieces follow
    the order of rows in each input partition, and only a partition's last
    sequence may be left short, so no row has to move.  Null and repeated keys
    are kept as they are; further columns are ignored.
    """
    chosen = pick(rows, key=key, text=text)
    key_type = chosen.schema["key"].dataType.simpleString()
    schema = (f"`{key}` {key_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, breaks = encoder(tokenizer), sentence_ends(tokenizer)

        def documents() -> Iterator[_Document]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    ids, sizes = encode.encode_all(part.column(1).to_pylist())
                    upto = np.cumsum(sizes)
                    whole = np.insert(ids, upto, end_id)
                    stops = upto + np.arange(1, len(upto) + 1)
                    for name, own in zip(part.column(0).to_pylist(), np.split(whole, stops[:-1])):
                        yield _Document(name, own)

        sequence = TaskContext.get().partitionId() << 32
        out: list[tuple] = []
        for window in _windows(documents(), breaks, length):
            offset = 0
            for document, start, taken in window:
                ids = document.ids[start:start + taken].astype("<i4")
                out.append((document.key, start, taken, zlib.crc32(ids), len(document.ids), sequence, offset)
                           + (ids,) * with_ids)
                offset += taken
            sequence += 1
            if len(out) >= 1024:
                yield record_batch(out, target)
                out = []
        if out:
            yield record_batch(out, target)

    target = arrow_schema(schema)
    return chosen.mapInArrow(run, schema)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack(read_table(spark, source_dir, "documents"), "doc_id", "text", default_tokenizer())
