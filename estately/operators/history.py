"""Versioned (type-2) history: one row per version with a validity interval.

A version holds the measured fields, a ``<field>_change`` percentage against the
version it replaced, ``effective_from``, ``effective_to`` (NULL while open) and
``is_current``.

:func:`merge_open_versions` folds one full snapshot into the open versions with a
single full outer join; each joined row emits its one or two output versions through
``inline``. Versions closed earlier never change, so they are neither read nor
rewritten by a merge (:mod:`estately.sources.history_store` keeps them in place).
:func:`backfill` builds the history N daily merges would leave, in one pass of window
functions over each key's dates instead of N sequential jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.functions.columns import utc_midnight

VALIDITY = ("effective_from", "effective_to", "is_current")


def change_col(field: str) -> str:
    return f"{field}_change"


def history_columns(keys, fields) -> list[str]:
    cols = list(keys)
    for f in fields:
        cols += [f, change_col(f)]
    return cols + list(VALIDITY)


def history_schema(keys, fields, field_types: dict | None = None) -> T.StructType:
    """Schema of a history: string keys, each field (double unless given) followed by
    its double ``_change``, then the validity columns."""
    field_types = field_types or {}
    out = [T.StructField(k, T.StringType()) for k in keys]
    for f in fields:
        out += [T.StructField(f, field_types.get(f, T.DoubleType())),
                T.StructField(change_col(f), T.DoubleType())]
    return T.StructType(out + [T.StructField("effective_from", T.TimestampType()),
                               T.StructField("effective_to", T.TimestampType()),
                               T.StructField("is_current", T.BooleanType())])


def percent_change(new: Column, old: Column) -> Column:
    """(new - old) / old * 100; 0 when old is NULL or 0, or new is NULL."""
    return F.coalesce(F.try_divide(new - old, old) * F.lit(100.0), F.lit(0.0))


def _differs(fields, left: str, right: str) -> Column:
    """True when any field differs; NULL equals NULL, NULL differs from a value."""
    return reduce(lambda a, b: a | b,
                  [~F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")) for f in fields])


def merge_open_versions(open_versions: DataFrame, snapshot: DataFrame, *, keys, fields, as_of: Column,
                        emit_tombstones: bool = False) -> DataFrame:
    """Merge one full snapshot (one row per key) into the open versions at ``as_of``.

    * key without an open version: a version opens at ``as_of`` with change 0;
    * open version with equal fields: kept as it is;
    * open version with different fields: closed at ``as_of``, and a version opens
      with the percentage change of each field;
    * open version whose key is absent: closed at ``as_of``; with ``emit_tombstones``
      an all-NULL version also opens, unless the closed one was all NULL already.

    Returns the open versions after the merge together with the versions it closed
    (``is_current`` tells them apart). Versions closed earlier are not needed: a daily
    merge reads and writes only what can change. An empty snapshot closes everything.
    """
    keys, fields = list(keys), list(fields)
    cols = history_columns(keys, fields)
    open_v = open_versions.select(*cols).filter(F.col("is_current")).select(
        *keys, F.struct(*[c for c in cols if c not in keys]).alias("o"))
    snap = snapshot.select(*keys, F.struct(*fields).alias("n"))
    j = open_v.join(snap, keys, "full")
    has_o, has_n = F.col("o").isNotNull(), F.col("n").isNotNull()
    changed = has_o & has_n & _differs(fields, "o", "n")

    def version(values: dict, frm: Column, to: Column, current: bool):
        parts = []
        for f in fields:
            parts += [values[f].alias(f), values[change_col(f)].alias(change_col(f))]
        return F.struct(*parts, frm.alias("effective_from"), to.alias("effective_to"),
                        F.lit(current).alias("is_current"))

    null_ts = F.lit(None).cast("timestamp")
    old_vals = {c: F.col(f"o.{c}") for f in fields for c in (f, change_col(f))}
    kept = version(old_vals, F.col("o.effective_from"), null_ts, True)
    closed_now = version(old_vals, F.col("o.effective_from"), as_of, False)
    opened_vals = {}
    for f in fields:
        opened_vals[f] = F.col(f"n.{f}")
        opened_vals[change_col(f)] = F.when(has_o, percent_change(F.col(f"n.{f}"), F.col(f"o.{f}"))) \
            .otherwise(F.lit(0.0))
    opened = version(opened_vals, as_of, null_ts, True)
    tomb_vals = {}
    for f in fields:
        tomb_vals[f] = F.lit(None).cast(snapshot.schema[f].dataType)
        tomb_vals[change_col(f)] = F.lit(0.0)
    tombstone = version(tomb_vals, as_of, null_ts, True)
    any_value = reduce(lambda a, b: a | b, [F.col(f"o.{f}").isNotNull() for f in fields])

    cases = [
        F.when(has_o & has_n & ~changed, kept),
        F.when(has_o & (changed | ~has_n), closed_now),
        F.when(has_n & (~has_o | changed), opened),
    ]
    if emit_tombstones:
        cases.append(F.when(has_o & ~has_n & any_value, tombstone))
    merged = j.select(*keys, F.inline(F.filter(F.array(*cases), lambda x: x.isNotNull())))
    return merged.select(*cols)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, *, keys, fields, as_of: Column,
                   emit_tombstones: bool = False) -> DataFrame:
    """The whole history after merging one snapshot: versions closed before are carried
    over unchanged, the open ones go through :func:`merge_open_versions`."""
    cols = history_columns(keys, fields)
    history = history.select(*cols)
    closed = history.filter(~F.col("is_current"))
    merged = merge_open_versions(history, snapshot, keys=keys, fields=fields, as_of=as_of,
                                 emit_tombstones=emit_tombstones)
    return closed.unionByName(merged)


def snapshot_calendar(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """The distinct snapshot dates with their 0-based position ``day_idx``.

    One row per day, so the table stays small (a decade is under 4,000 rows) and is
    safe to broadcast; the numbering runs after the distinct aggregation.
    """
    days = df.select(F.col(date_col).alias("snapshot_date")).filter(F.col("snapshot_date").isNotNull()).distinct()
    return days.withColumn("day_idx", F.row_number().over(Window.orderBy("snapshot_date")) - 1)


def backfill(snapshots: DataFrame, calendar: DataFrame, *, keys, fields) -> DataFrame:
    """The history that merging each calendar day's snapshot in date order would leave.

    ``snapshots`` holds one row per (snapshot_date, key) with the fields; a key
    absent from a calendar day is delisted that day. A version starts when a key
    appears after an absence (change 0) or its fields differ from the previous day
    (percentage change); it ends at the next calendar day it is not carried into.
    All work is per key (window over its dates), so no key holds more rows than days.
    """
    keys, fields = list(keys), list(fields)
    cal = F.broadcast(calendar.select("snapshot_date", "day_idx"))
    rows = snapshots.select("snapshot_date", *keys, *fields).join(cal, "snapshot_date")
    w = Window.partitionBy(*keys).orderBy("day_idx")
    prev_idx = F.lag("day_idx").over(w)
    continues = F.coalesce(prev_idx == F.col("day_idx") - 1, F.lit(False))
    diff = reduce(lambda a, b: a | b, [~F.col(f).eqNullSafe(F.lag(f).over(w)) for f in fields])
    marked = rows.select(
        "*", continues.alias("_cont"), diff.alias("_diff"),
        *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields])
    marked = marked.withColumn("_start", ~F.col("_cont") | F.col("_diff"))
    for f in fields:
        marked = marked.withColumn(
            change_col(f), F.when(F.col("_start"), F.when(F.col("_cont"), percent_change(
                F.col(f), F.col(f"_prev_{f}"))).otherwise(F.lit(0.0))))
    marked = marked.withColumn(
        "_version", F.sum(F.col("_start").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    aggs = [F.min("day_idx").alias("_first"), F.max("day_idx").alias("_last")]
    for f in fields:
        aggs += [F.first(f, ignorenulls=True).alias(f),
                 F.first(change_col(f), ignorenulls=True).alias(change_col(f))]
    versions = marked.groupBy(*keys, "_version").agg(*aggs)
    starts = cal.select(F.col("day_idx").alias("_first"), F.col("snapshot_date").alias("_from_date"))
    ends = cal.select((F.col("day_idx") - 1).alias("_last"), F.col("snapshot_date").alias("_to_date"))
    out = versions.join(starts, "_first").join(ends, "_last", "left")
    return out.select(
        *keys,
        *[c for f in fields for c in (F.col(f), F.col(change_col(f)))],
        utc_midnight(F.col("_from_date")).alias("effective_from"),
        utc_midnight(F.col("_to_date")).alias("effective_to"),
        F.col("_to_date").isNull().alias("is_current"),
    )


def open_versions(history: DataFrame, measure: str, renamed: str) -> DataFrame:
    """Open versions with the measure renamed for analysis."""
    return history.filter(F.col("is_current")).withColumnRenamed(measure, renamed)


def classify_pair(old: DataFrame, new: DataFrame, *, keys, compare) -> DataFrame:
    """Align two snapshots on ``keys``: status new / gone / changed / same.

    ``old``/``new`` columns are suffixed ``_old``/``_new``; comparison is exact and
    NULL-safe (NULL equals NULL, NULL differs from a value).
    """
    keys = list(keys)
    o = old.select(*keys, *[F.col(c).alias(f"{c}_old") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"{c}_new") for c in compare], F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full")
    differs = reduce(lambda a, b: a | b, [~F.col(f"{c}_old").eqNullSafe(F.col(f"{c}_new")) for c in compare])
    status = (F.when(F.col("_in_old").isNull(), F.lit("new"))
              .when(F.col("_in_new").isNull(), F.lit("gone"))
              .when(differs, F.lit("changed"))
              .otherwise(F.lit("same")))
    return j.withColumn("status", status).drop("_in_old", "_in_new")


def replay_parts(open_versions: DataFrame, snapshots: DataFrame, calendar: DataFrame, *, keys,
                 fields) -> DataFrame:
    """What merging each calendar day's snapshot in turn into ``open_versions`` writes,
    computed in one pass: each version once, with the day index from which it is open
    (``since_day``, 0 for those open before) and the one that closed it (``until_day``, NULL while open).

    The open versions enter as a day -1 row of their key; from there the rules are those
    of :func:`backfill` (a version continues while its key is present on consecutive
    days with equal fields). A version carried over from ``open_versions`` keeps its
    ``effective_from`` and change.
    """
    keys, fields = list(keys), list(fields)
    cal = F.broadcast(calendar.select("snapshot_date", "day_idx"))
    rows = snapshots.select(*keys, *fields, "snapshot_date").join(cal, "snapshot_date").select(
        *keys, *fields, "day_idx", F.lit(None).cast("timestamp").alias("_seed_from"),
        *[F.lit(None).cast("double").alias(f"_seed_{change_col(f)}") for f in fields],
        F.lit(False).alias("_seed"))
    seeds = open_versions.filter(F.col("is_current")).select(
        *keys, *fields, F.lit(-1).alias("day_idx"), F.col("effective_from").alias("_seed_from"),
        *[F.col(change_col(f)).alias(f"_seed_{change_col(f)}") for f in fields], F.lit(True).alias("_seed"))
    allrows = seeds.unionByName(rows)
    w = Window.partitionBy(*keys).orderBy("day_idx")
    continues = F.coalesce(F.lag("day_idx").over(w) == F.col("day_idx") - 1, F.lit(False))
    diff = reduce(lambda a, b: a | b, [~F.col(f).eqNullSafe(F.lag(f).over(w)) for f in fields])
    marked = allrows.select("*", continues.alias("_cont"), diff.alias("_diff"),
                            *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields])
    marked = marked.withColumn("_start", F.col("_seed") | ~F.col("_cont") | F.col("_diff"))
    for f in fields:
        marked = marked.withColumn(change_col(f), F.when(F.col("_start"), F.when(
            F.col("_seed"), F.col(f"_seed_{change_col(f)}")).when(
            F.col("_cont"), percent_change(F.col(f), F.col(f"_prev_{f}"))).otherwise(F.lit(0.0))))
    marked = marked.withColumn("_version", F.sum(F.col("_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    aggs = [F.min("day_idx").alias("_first"), F.max("day_idx").alias("_last"),
            F.first("_seed_from", ignorenulls=True).alias("_seed_from")]
    for f in fields:
        aggs += [F.first(f, ignorenulls=True).alias(f), F.first(change_col(f), ignorenulls=True).alias(change_col(f))]
    versions = marked.groupBy(*keys, "_version").agg(*aggs)
    starts = cal.select(F.col("day_idx").alias("_first"), F.col("snapshot_date").alias("_from_date"))
    ends = cal.select((F.col("day_idx") - 1).alias("_last"), F.col("snapshot_date").alias("_to_date"))
    v = versions.join(starts, "_first", "left").join(ends, "_last", "left")
    frm = F.coalesce(F.col("_seed_from"), utc_midnight(F.col("_from_date")))
    values = [c for f in fields for c in (F.col(f), F.col(change_col(f)))]
    return v.select(
        *keys, *values, frm.alias("effective_from"), utc_midnight(F.col("_to_date")).alias("effective_to"),
        F.col("_to_date").isNull().alias("is_current"), F.greatest(F.col("_first"), F.lit(0)).alias("since_day"),
        F.when(F.col("_to_date").isNotNull(), F.col("_last") + 1).alias("until_day"))
