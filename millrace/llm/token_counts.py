"""Token counts of whole texts, without their ids.

An Arrow function takes a column of texts and returns lengths only.  It cuts
each column into batches of about equal bytes, whatever the number of texts,
so that a worker's memory doesn't depend on how long they are.  Longer texts
are encoded in parts, cut where no token can reach across.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import batch_function, pick, read_table, text_or_empty
from millrace.llm.tokens import JsonEncoder, default_tokenizer, encoder

BATCH_BYTES = 1 << 22
# Tokens that a training sequence holds; longer documents are marked.
TOKEN_LIMIT = 1024


class TokenCounter:
    """Counts tokens as a vocabulary's own library does by default.

    The tokenizers library takes a special token's string inside a text for
    that token; sentencepiece takes it for ordinary text.
    """

    def __init__(self, path: str) -> None:
        self.encode = encoder(path)
        self.special: re.Pattern[str] | None = None
        self.whole_texts = None
        if isinstance(self.encode, JsonEncoder):
            added = self.encode.tokenizer.get_added_tokens_decoder().values()
            if self.encode.by_piece and not any(t.lstrip or t.rstrip or t.single_word for t in added):
                names = sorted((t.content for t in added), key=len, reverse=True)
                self.special = re.compile("|".join(map(re.escape, names))) if names else None
            else:
                from tokenizers import Tokenizer

                self.whole_texts = Tokenizer.from_file(path)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if self.whole_texts:
            return np.array([len(self.whole_texts.encode(t, add_special_tokens=False)) for t in texts], np.int64)
        if self.special is None or not any(map(self.special.search, texts)):
            return self.encode.encode_all(texts, with_ids=False)[1]
        parts = [self.special.split(t) for t in texts]
        sizes = self.encode.encode_all((p for own in parts for p in own), with_ids=False)[1]
        starts = np.concatenate(([0], np.cumsum([*map(len, parts)])[:-1]))
        return np.add.reduceat(sizes, starts) + np.array([len(own) - 1 for own in parts])


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(path)


def byte_batches(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Slices of ``texts`` in order, each of about ``size`` bytes or one longer text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = int(upto[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(upto, before + size, "right")))
        yield texts[at:end]
        at = end


def token_count(text: str | Column, tokenizer: str) -> Column:
    """The number of tokens of a whole text under a tokenizer file.

    No begin, end or other special tokens are added.  Null and empty texts
    have none.
    """
    def run(texts: pa.Array) -> pa.Array:
        count = counter(tokenizer).count
        found = [count([t or "" for t in part.to_pylist()]) for part in byte_batches(texts, BATCH_BYTES)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *found]))

    return batch_function(run, "long", text)


def count_tokens(rows: DataFrame, key: str, text: str, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of ``rows``: the key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty.  Null and repeated keys are kept as they are;
    further columns are ignored.
    """
    texts = pick(rows, key=key, text=text)
    return (texts.select("key", F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
                         token_count("text", tokenizer).alias("n_tokens"))
            .select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, source_dir, "documents"), "doc_id", "text", default_tokenizer())
