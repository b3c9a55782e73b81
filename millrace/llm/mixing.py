"""Sampling a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting scales the token mass of every (source, language,
topic) cell until the kept tokens have the wanted share for each source, each
language and each topic at once.  A cell's kept mass over its whole mass is the
probability with which each of its documents is sampled; no cell gives more than
it has, so no document is repeated.  Few cells are scaled in memory, many as a
stored table; both take the same steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import pick, read_table, stored, text_or_empty
from millrace.session import fresh_location

ATTRIBUTES = ("source", "lang", "topic")
# Up to this many cells are scaled in memory and broadcast; more stay a table.
HELD_CELLS = 300_000
STEPS = 1000
TOLERANCE = 1e-9
# Kinds of text by what they contain; the first that matches counts.
TOPIC_PATTERNS = {
    "licence": r"(?i)\blicen[cs]ed? |rights reserved",
    "contact": r"@\w+\.\w",
}
OTHER_TOPIC = "general"

Shares = Mapping[str | None, float]


def topic_by_pattern(text: str | Column, patterns: Mapping[str, str] = TOPIC_PATTERNS) -> Column:
    """The first topic whose pattern occurs in the whole text, or ``general``."""
    value, topic = text_or_empty(text), F.lit(OTHER_TOPIC)
    for name, pattern in reversed(patterns.items()):
        topic = F.when(value.rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def tempered(masses: pd.Series, temperature: float) -> pd.Series:
    """Shares that follow the masses to a power: 1 keeps them, 0 makes them equal."""
    raised = masses.where(masses <= 0, masses.clip(lower=1e-300) ** temperature)
    return raised / raised.sum()


def rake(available: np.ndarray, members: Sequence[np.ndarray], targets: Sequence[np.ndarray], total: float,
         steps: int = STEPS, tolerance: float = TOLERANCE) -> np.ndarray:
    """The mass to keep of each cell.

    ``members[a][c]`` is the value that cell c has for attribute a, and
    ``targets[a]`` the wanted share of each value.  The kept masses add up to
    ``total``.  Where targets ask for more than there is, or contradict each
    other, the last step's masses come as near as full cells allow.
    """
    kept = available * (total / available.sum()) if available.sum() else available.astype(float)
    for _ in range(steps):
        before = kept
        for which, shares in zip(members, targets):
            now = np.bincount(which, kept, len(shares))
            factor = np.divide(shares * total, now, out=np.zeros(len(shares)), where=now > 0)
            kept = np.minimum(kept * factor[which], available)
        if np.abs(kept - before).sum() <= tolerance * max(total, 1e-300):
            break
    return kept


def cell_probabilities(cells: pd.DataFrame, keep: float, temperature: float,
                       wanted: Mapping[str, Shares]) -> np.ndarray:
    """The sampling probability of each cell of (source, lang, topic, tokens)."""
    members, targets = [], []
    for name in ATTRIBUTES:
        which, values = pd.factorize(cells[name], use_na_sentinel=False)
        masses = pd.Series(np.bincount(which, cells["tokens"], len(values)))
        if name in wanted:
            shares = pd.Series([wanted[name].get(None if pd.isna(v) else v, 0.0) for v in values])
            shares = shares / (shares.sum() or 1.0)
        else:
            shares = tempered(masses, temperature) if masses.sum() else masses
        members.append(which)
        targets.append(shares.to_numpy(float))
    available = cells["tokens"].to_numpy(float)
    kept = rake(available, members, targets, keep * available.sum())
    return np.divide(kept, available, out=np.full(len(cells), keep), where=available > 0)


def _with_targets(cells: DataFrame, name: str, total: float, temperature: float, shares: Shares | None) -> DataFrame:
    """Add ``<name>_target``, the mass wanted for each cell's value of an attribute."""
    masses = cells.groupBy(F.col(name).alias("value")).agg(F.sum("available").alias("mass"))
    if shares is None:
        weight = F.when(F.col("mass") > 0, F.pow("mass", F.lit(float(temperature)))).otherwise(0.0)
    else:
        named = cells.sparkSession.createDataFrame([(v, float(n)) for v, n in shares.items()], "named string, share double")
        masses = masses.join(named, F.col("value").eqNullSafe(F.col("named")), "left")
        weight = F.coalesce("share", F.lit(0.0))
    weights = masses.select("value", weight.alias("weight"))
    whole = weights.agg(F.sum("weight")).first()[0] or 1.0
    return (cells.join(weights, F.col(name).eqNullSafe(F.col("value")))
            .select(*cells.columns, (F.col("weight") / whole * total).alias(f"{name}_target")))


def _scaled(cells: DataFrame, name: str) -> DataFrame:
    """The cells with ``kept`` scaled to the targets of one attribute, as far as they have it."""
    sums = cells.groupBy(F.col(name).alias("value")).agg(F.sum("kept").alias("now"))
    scaled = F.when(F.col("now") > 0, F.least(F.col("kept") * (F.col(f"{name}_target") / F.col("now")), "available")).otherwise(0.0)
    return (cells.join(sums, F.col(name).eqNullSafe(F.col("value")))
            .select(*(c for c in cells.columns if c != "kept"), scaled.alias("kept")))


def probability_table(cells: DataFrame, keep: float, temperature: float, wanted: Mapping[str, Shares]) -> DataFrame:
    """The cells with the probabilities of ``cell_probabilities``, none of them held in one place.

    Each step's masses are stored, and those of the step before removed.
    """
    spark = cells.sparkSession
    state = cells.select(*ATTRIBUTES, F.col("tokens").cast("double").alias("available"))
    total = keep * (state.agg(F.sum("available")).first()[0] or 0.0)
    for name in ATTRIBUTES:
        state = _with_targets(state, name, total, temperature, wanted.get(name))
    state = stored(state.withColumn("kept", F.col("available") * keep), "mixture_cells")
    last = None
    for _ in range(STEPS):
        step = state.drop("before").withColumn("before", F.col("kept"))
        for name in ATTRIBUTES:
            step = _scaled(step, name)
        path = fresh_location(spark, "mixture_steps")
        step.write.parquet(path)
        state = spark.read.schema(step.schema).parquet(path)
        if last:
            folder = spark._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)  # written by the step before
        last = path
        if state.agg(F.sum(F.abs(F.col("kept") - F.col("before")))).first()[0] <= TOLERANCE * max(total, 1e-300):
            break
    return state.select(*ATTRIBUTES, F.when(F.col("available") > 0, F.col("kept") / F.col("available"))
                        .otherwise(float(keep)).alias("probability"))


def sample_to_targets(rows: DataFrame, key: str, text: str, source: str, lang: str, topic: str | Column,
                      keep: float = 0.5, temperature: float = 0.7,
                      wanted: Mapping[str, Shares] | None = None, seed: int = 0) -> DataFrame:
    """Each document's sampling probability and whether it is sampled.

    ``wanted`` names target shares by attribute (``source``, ``lang``,
    ``topic``) and value; attributes without them get their own shares to the
    power ``temperature``.  ``keep`` is the share of all tokens to sample, a
    token being a word between white space.  Returns the key, ``version`` (a
    hash of the text), the three attributes, ``tokens``, ``probability`` and
    ``sampled``, which a hash of key and text decides.  Null attributes count
    as a value.  Documents without words have their cell's probability.
    """
    spark = rows.sparkSession
    base = pick(rows, key=key, text=text, source=source, lang=lang, **({} if isinstance(topic, Column) else {"topic": topic}))
    # Stored once: the texts are read a single time, all further steps take these short rows.
    measured = stored(base.select("key", F.xxhash64("text").alias("version"), "source", "lang",
                                  (topic if isinstance(topic, Column) else F.col("topic")).alias("topic"),
                                  F.regexp_count(text_or_empty("text"), F.lit(r"\S+")).cast("long").alias("tokens")),
                      "measured_documents")
    sizes = measured.groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens"))
    cells = sizes.limit(HELD_CELLS + 1).toArrow().to_pandas()
    if len(cells) > HELD_CELLS:
        table = probability_table(stored(sizes, "mixture_sizes"), keep, temperature, wanted or {})
    else:
        cells = cells.sort_values([*ATTRIBUTES], ignore_index=True)
        found = cells[[*ATTRIBUTES]].assign(probability=cell_probabilities(cells, keep, temperature, wanted or {}))
        schema = pa.schema([*((name, pa.string()) for name in ATTRIBUTES), ("probability", pa.float64())])
        table = F.broadcast(spark.createDataFrame(pa.Table.from_pandas(found, schema, preserve_index=False)))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "version"), 11) / float(1 << 53)
    table = table.toDF(*(f"{name}_of" for name in ATTRIBUTES), "probability")
    matched = [F.col(name).eqNullSafe(F.col(f"{name}_of")) for name in ATTRIBUTES]
    return (measured.join(table, matched[0] & matched[1] & matched[2])
            .select(F.col("key").alias(key), "version", *ATTRIBUTES, "tokens", "probability",
                    (drawn < F.col("probability")).alias("sampled")))


def sample_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling probabilities of all documents for half of their tokens, with large sources and languages damped."""
    return sample_to_targets(read_table(spark, source_dir, "documents"), "doc_id", "text", "source", "lang",
                             topic_by_pattern("text"))
