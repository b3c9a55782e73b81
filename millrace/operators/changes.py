"""Row-level table changes and change history over ordinary tables.

These give the results of upserts, conditional updates and deletes,
snapshot differences and time travel as DataFrame jobs.  A history is a
table whose rows carry ``_version``, ``_changed_at`` and ``_op`` (insert,
update or delete) and is unique on key and version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    return ~_all([F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``cond`` is true; every assignment reads the old row.

    One projection: ``when(cond, new).otherwise(old)`` per assigned column.
    A false or null condition leaves the row unchanged.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; false or unknown keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a non-null key occurs twice (checked before any write)."""
    dup = (df.filter(_all([F.col(k).isNotNull() for k in keys]))
           .groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count())
    if dup:
        raise ValueError(f"source holds a key of {list(keys)} more than once")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 set_values: Mapping[str, Column], insert_values: Mapping[str, Column],
                 delete_when: Column | None = None) -> DataFrame:
    """Merge a keyed source into a keyed target.

    A matched target row is deleted when ``delete_when`` (over ``s.``
    columns) holds, else updated with ``set_values``; unmatched source rows
    are inserted with ``insert_values`` unless marked for deletion; other
    target rows are kept.  Null keys never match.  Duplicate source keys
    raise before anything is computed.  Expressions refer to ``t.<col>``
    and ``s.<col>``.
    """
    assert_unique_keys(source, keys)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, _all([F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]), "full_outer")
    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    delete = F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False)
    out_cols = []
    for f in target.schema.fields:
        c = f.name
        matched_value = set_values.get(c, F.col(f"t.{c}"))
        inserted = insert_values.get(c, F.lit(None))
        out_cols.append(F.when(in_t & in_s, matched_value).when(in_t, F.col(f"t.{c}"))
                        .otherwise(inserted).cast(f.dataType).alias(c))
    return joined.filter(~(in_s & delete)).select(*out_cols)


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows inserted, updated or deleted between two uniquely keyed states.

    Inserts and updates carry the new values, deletes the old ones; nulls
    compare equal to each other.  Applying the rows to ``old`` gives ``new``.
    """
    values = [c for c in new.columns if c not in keys]
    o = old.withColumn("_in_o", F.lit(True)).alias("o")
    n = new.withColumn("_in_n", F.lit(True)).alias("n")
    joined = o.join(n, _all([F.col(f"o.{k}") == F.col(f"n.{k}") for k in keys]), "full_outer")
    in_o, in_n = F.col("o._in_o").isNotNull(), F.col("n._in_n").isNotNull()
    op = (F.when(in_o & in_n & _null_safe_differs(values, "o", "n"), "update")
          .when(in_n & ~in_o, "insert").when(in_o & ~in_n, "delete"))
    def side(c: str) -> Column:
        return F.when(in_n, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))

    return (joined.select(op.alias("_op"), *[side(c).alias(c) for c in new.columns])
            .filter(F.col("_op").isNotNull())
            .select(*keys, "_op", *values))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   value_cols: Sequence[str]) -> DataFrame:
    """Each key's row with the greatest ``order`` values, as one aggregate.

    ``max(struct(order..., values...))`` is combined map-side, so a key with
    very many rows never has to be gathered in one place.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols])).alias("_m")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_m.{c}").alias(c) for c in list(order) + list(value_cols)])


def read_as_of(history: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
               version: int | None = None, ts: Column | None = None) -> DataFrame:
    """State at a version or time (inclusive): each key's last change unless a delete."""
    h = history
    if version is not None:
        h = h.filter(F.col("_version") <= version)
    if ts is not None:
        h = h.filter(F.col("_changed_at") <= ts)
    last = latest_per_key(h, keys, ["_version"], ["_changed_at", "_op", *value_cols])
    return last.filter(F.col("_op") != "delete").select(*keys, *value_cols, "_version", "_changed_at")


def rollback_changes(history: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                     version: int) -> DataFrame:
    """Changes that bring the current state back to ``version``; history untouched."""
    now = read_as_of(history, keys, value_cols).select(*keys, *value_cols)
    then = read_as_of(history, keys, value_cols, version=version).select(*keys, *value_cols)
    return snapshot_diff(now, then, keys)


def change_counts(history: DataFrame, by: Column) -> DataFrame:
    """Inserts, updates, deletes and distinct versions per ``by`` (after version 0)."""
    return (history.filter(F.col("_version") > 0).groupBy(by)
            .agg(F.count_if(F.col("_op") == "insert").alias("n_insert"),
                 F.count_if(F.col("_op") == "update").alias("n_update"),
                 F.count_if(F.col("_op") == "delete").alias("n_delete"),
                 F.count_distinct("_version").alias("n_versions")))
