"""What unit prices depend on, and how long listings stay on the market."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.operators.impute import impute_apartment_attributes, truncate_area
from estately.plans.deals import latest_clean_rows
from estately.sources.tables import read_table

#: The price model's features: an amount for each value of the first, a multiple of the others.
VALUE_FEATURES = ("serie", "district", "micro_district", "condition", "toilet")
NUMBER_FEATURES = ("year", "ceiling_height")
#: A direction that carries less than this share of the largest one repeats others (a district follows from its parts).
_REPEATS = 1e-11

TIME_ON_MARKET_CURVE_SQL = """
WITH cal AS (SELECT snapshot_date AS d, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_d
             FROM (SELECT DISTINCT snapshot_date FROM apartment_listings)),
s AS (SELECT slug, min(snapshot_date) AS first_d, max(snapshot_date) AS last_d, min(district) AS district
      FROM apartment_listings WHERE slug IS NOT NULL GROUP BY slug),
t AS (SELECT district, next_d IS NOT NULL AS left_market, coalesce(next_d, last_d) - first_d AS duration
      FROM s JOIN cal ON cal.d = s.last_d WHERE first_d > (SELECT min(d) FROM cal)),
g AS (SELECT district, unnest(range(1, max(duration) + 1)) AS days FROM t GROUP BY district),
n AS (SELECT g.district, g.days, count(*) FILTER (WHERE duration >= days) AS n_at_risk,
             count(*) FILTER (WHERE duration = days AND left_market) AS n_exits
      FROM g JOIN t ON t.district IS NOT DISTINCT FROM g.district GROUP BY ALL)
SELECT district, days::INT AS days, n_at_risk, n_exits,
       product(1 - n_exits / n_at_risk) OVER (PARTITION BY district ORDER BY days) AS share_listed FROM n
"""


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and number of days, the share of newly listed apartments still on the market (Kaplan-Meier).

    Listings of the first date are left out, as they may be older. Those present on the last date haven't left yet and
    count for as long as they were seen.
    """
    raw = read_table(spark, data_dir, "apartment_listings").select("snapshot_date", "slug", "district")
    dates = raw.select("snapshot_date").distinct()
    by_date = Window.orderBy("snapshot_date")  # one row per date
    calendar = dates.select(F.col("snapshot_date").alias("last"), F.lead("snapshot_date").over(by_date).alias("next"),
                            F.min("snapshot_date").over(by_date).alias("start"))
    seen = raw.filter("slug IS NOT NULL").groupBy("slug").agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"), F.min("district").alias("district"))
    stays = seen.join(F.broadcast(calendar), "last").filter("first > start").select(
        "district", F.datediff(F.coalesce("next", "last"), "first").alias("days"), F.col("next").isNotNull().cast("int").alias("left"))
    counts = stays.groupBy("district", "days").agg(F.count("*").alias("n"), F.sum("left").alias("n_exits"))
    every_day = counts.groupBy("district").agg(F.max("days").alias("longest")).filter("longest > 0").select(
        "district", F.explode(F.sequence(F.lit(1), "longest")).alias("days"), F.lit(0).alias("n"), F.lit(0).alias("n_exits"))
    counts = counts.union(every_day).groupBy("district", "days").agg(F.sum("n").alias("n"), F.sum("n_exits").alias("n_exits"))
    at_risk = F.sum("n").over(Window.partitionBy("district").orderBy(F.desc("days")))
    share = F.product(1 - F.col("n_exits") / F.col("n_at_risk")).over(Window.partitionBy("district").orderBy("days"))
    return (counts.filter("days > 0").withColumn("n_at_risk", at_risk)
            .select("district", "days", "n_at_risk", "n_exits", share.alias("share_listed")))


def _terms(rows: DataFrame) -> DataFrame:
    """Each row as the terms of its sum: ``(feature, value, x)``; the target is a term of its own."""
    def term(feature: str, value: Column, x: Column) -> Column:
        return F.struct(F.lit(feature).alias("feature"), value.alias("value"), x.alias("x"))

    one, none, plain = F.lit(1.0), F.lit("none"), F.lit("")
    terms = [term("", plain, one), term("target", plain, F.col("target"))]
    terms += [term(name, F.coalesce(F.col(name).cast("string"), none), one) for name in VALUE_FEATURES]
    terms += [term(name, F.when(F.col(name).isNull(), none).otherwise(plain), F.coalesce(name, one)) for name in NUMBER_FEATURES]
    return rows.select(F.array(*terms).alias("terms"))


def cross_products(rows: DataFrame) -> DataFrame:
    """The sums of products of all pairs of terms that meet in a row: all that least squares needs of the rows.

    As many rows as pairs of feature values, however many listings there are.
    """
    pairs = _terms(rows).select("terms", F.explode("terms").alias("a")).select("a", F.explode("terms").alias("b"))
    return pairs.groupBy("a.feature", "a.value", F.col("b.feature").alias("with_feature"), F.col("b.value").alias("with_value")).agg(
        F.sum(F.col("a.x") * F.col("b.x")).alias("product"))


def explained(terms: list[tuple[str, str]], products: np.ndarray, without: str | None = None) -> float:
    """The share of the target's squared deviations that a fit of all features but ``without`` explains."""
    target = terms.index(("target", ""))
    used = [i for i, (feature, _) in enumerate(terms) if feature not in ("target", without)]
    scale = np.sqrt(np.diag(products)[used])
    moments, with_target = products[np.ix_(used, used)] / np.outer(scale, scale), products[used, target] / scale
    sizes, directions = np.linalg.eigh(moments)
    kept = sizes > _REPEATS * sizes[-1]
    return float(((directions[:, kept].T @ with_target) ** 2 / sizes[kept]).sum() / products[target, target])


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the differences in unit price seven features explain, together and without each of them.

    One least-squares fit over every apartment's last clean row, and one more without each feature. Spark sums up products of
    feature values; the fits need these sums alone.
    """
    rows = impute_apartment_attributes(truncate_area(latest_clean_rows(spark, data_dir)))
    # Means are taken off first, so that sums of squares keep their precision.
    means = rows.agg(*[F.avg(name).alias(name) for name in ("sqm_price", *NUMBER_FEATURES)]).first()
    centred = rows.select(*VALUE_FEATURES, *[(F.col(n) - F.lit(means[n])).alias(n) for n in NUMBER_FEATURES],
                          (F.col("sqm_price") - F.lit(means["sqm_price"])).alias("target"))
    found = cross_products(centred).collect()
    terms = sorted({(r["feature"], r["value"]) for r in found})
    at = {term: i for i, term in enumerate(terms)}
    products = np.zeros((len(terms), len(terms)))
    for r in found:
        products[at[r["feature"], r["value"]], at[r["with_feature"], r["with_value"]]] = r["product"]
    fits = []
    if found and products[at["target", ""], at["target", ""]] > 0:
        whole = explained(terms, products)
        fits = [(name, whole, min(whole, explained(terms, products, name))) for name in VALUE_FEATURES + NUMBER_FEATURES]
    return spark.createDataFrame(fits, "feature string, r2_all double, r2_without double")
