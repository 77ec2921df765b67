"""Peer-group outlier detection on unit prices (log scale, median absolute deviation).

Statistics are computed per group and joined back; the group table (one row per
group) is small enough for adaptive execution to broadcast once its size is known at
run time. Exact lower medians come from
:func:`estately.operators.ranking.group_quantile`, which never gathers a group in one
task, so a peer group holding a third of the market is split like any other data.
The approximate variant keeps a fixed-size ``percentile_approx`` sketch per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estately.operators.ranking import group_quantile

APPROX_ACCURACY = 10000


def lower_median(col: str, exact: bool = True, accuracy: int = APPROX_ACCURACY) -> Column:
    """The lower middle value as an aggregate expression (NULLs ignored).

    Exact is ``percentile_disc(0.5)``, whose buffer holds every distinct value of the
    group in one task: use it only where groups are bounded, and
    :func:`estately.operators.ranking.group_quantile` otherwise.
    """
    if exact:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")
    return F.percentile_approx(F.col(col), 0.5, accuracy)


def _key_match(keys, null_safe: bool):
    cond = None
    for k in keys:
        left, right = F.col(k), F.col(f"_g_{k}")
        c = left.eqNullSafe(right) if null_safe else (left == right)
        cond = c if cond is None else cond & c
    return cond


def group_log_stats(df: DataFrame, value_col: str, group_cols, *, exact: bool = True,
                    null_groups: bool = False) -> DataFrame:
    """Per group: ``n`` rows, ``median_log`` of ln(value), ``mad_log`` around it.

    Only rows with a positive value count. With ``null_groups=False`` rows with a
    NULL in any group column get no statistics; otherwise NULL forms its own group.
    Medians are lower medians (k-th smallest, k = ceil(n/2)), exact or approximate.
    """
    group_cols = list(group_cols)
    base = df.filter(F.col(value_col) > 0).select(*group_cols, F.ln(F.col(value_col)).alias("_lv"))
    if not null_groups:
        for g in group_cols:
            base = base.filter(F.col(g).isNotNull())
    if exact:
        centre = group_quantile(base, group_cols, "_lv", 0.5, "median_log", "n")
    else:
        centre = base.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("n"), lower_median("_lv", exact=False).alias("median_log"))
    centre_keyed = centre.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "n", "median_log")
    dev = base.join(centre_keyed, _key_match(group_cols, null_groups), "inner").select(
        *group_cols, "n", "median_log", F.abs(F.col("_lv") - F.col("median_log")).alias("_dev"))
    if not exact:
        return dev.groupBy(*group_cols).agg(
            F.first("n").alias("n"), F.first("median_log").alias("median_log"),
            lower_median("_dev", exact=False).alias("mad_log"))
    mad = group_quantile(dev, group_cols, "_dev", 0.5, "mad_log")
    mad_keyed = mad.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "mad_log")
    return centre.join(mad_keyed, _key_match(group_cols, True), "left").select(
        *group_cols, "n", "median_log", "mad_log")


def flag_anomalies(df: DataFrame, *, value_col: str, group_cols, hard_low: float, hard_high: float,
                   min_group_size: int = 8, mad_k: float = 3.0, exact: bool = True,
                   keep_stats: bool = False) -> DataFrame:
    """Add ``is_anomaly``: outside [hard_low, hard_high], or a high-side log-MAD outlier.

    A value is a group outlier when its group has at least ``min_group_size`` rows, a
    positive MAD and ``ln v > median + mad_k * MAD``. Rows without group statistics
    (small groups included) are judged by the hard range only. No row is dropped.
    With ``keep_stats`` the group's ``n``, ``median_log`` and ``mad_log`` stay.
    """
    group_cols = list(group_cols)
    stats = group_log_stats(df, value_col, group_cols, exact=exact)
    joined = df.join(stats, group_cols, "left")
    v = F.col(value_col)
    hard = (v < hard_low) | (v > hard_high)
    group_rule = ((v > 0) & (F.col("n") >= min_group_size) & (F.col("mad_log") > 0)
                  & (F.ln(v) > F.col("median_log") + F.lit(mad_k) * F.col("mad_log")))
    out = joined.withColumn(
        "is_anomaly", F.when(v.isNull(), F.lit(None).cast("boolean"))
        .otherwise(hard | F.coalesce(group_rule, F.lit(False))))
    out = out.withColumn("hard_range", F.coalesce(hard, F.lit(False)))
    if not keep_stats:
        out = out.drop("n", "median_log", "mad_log")
    return out
