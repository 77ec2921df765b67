"""Ranking operators that keep the work spread over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estately.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order`` without moving them into one partition.

    The rows are range-partitioned and sorted (``orderBy``), checkpointed so the
    partition boundaries stay fixed, counted per partition, and each row's number is
    its partition's offset plus its position inside the partition. Only the table of
    per-partition counts (one row per partition) is broadcast.
    """
    ordered = checkpointed(df.orderBy(*order))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + local + 1).cast("int")).drop("_pid", "_mid", "_off")


def top_k_per_group(df: DataFrame, group_cols, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` is planned with a per-partition limit before the shuffle,
    so a large group sends at most ``k`` rows per map partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


#: Rank error of the approximate quantiles below: at most one row in this many.
_ACCURACY = 10_000


def group_quantile(df: DataFrame, group_cols, value_col: str, q: float = 0.5,
                   name: str = "quantile", count_name: str | None = None) -> DataFrame:
    """Exact lower quantile per group: the k-th smallest non-NULL value, k = ceil(q * n).

    A bounded sketch per group gives two values that enclose the wanted one with at most a few
    rows in ten thousand between them. Values below the lower one are only counted; the others, up
    to the upper one, are counted by value, and a running sum over these finds the k-th row.
    No task holds a group, and nothing runs while the query is built.
    NULL group values form their own group. Returns one row per group with ``name``
    (and the group's row count as ``count_name`` when given).
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
    around = [max(0.0, q - 2 / _ACCURACY), min(1.0, q + 2 / _ACCURACY)]
    sketch = F.percentile_approx("_v", around, _ACCURACY)
    ranges = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_range"))
    ranges = ranges.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_n",
                           F.col("_range")[0].alias("_low"), F.col("_range")[1].alias("_high"))
    match = F.lit(True)
    for g in group_cols:
        match = match & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    near = (vals.join(ranges, match).filter(F.col("_v") <= F.col("_high"))
            .groupBy(*group_cols, "_n", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(*group_cols).orderBy(F.col("_v").asc_nulls_first()))
    k = F.ceil(F.lit(q) * F.col("_n"))
    out = near.withColumn("_upto", upto).filter((F.col("_upto") >= k) & (F.col("_upto") - F.col("_c") < k))
    out = out.select(*group_cols, F.col("_v").alias(name), "_n")
    return out.withColumnRenamed("_n", count_name) if count_name else out.drop("_n")
