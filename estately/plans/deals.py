"""Deal finding: asking price against predicted price, and the predictions themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.functions.columns import as_double, truncate_to_int, utc_midnight
from estately.operators.history import history_schema, merge_open_versions
from estately.operators.normalize import clean_listings
from estately.operators.ranking import global_row_number, group_quantile, top_k_per_group
from estately.plans.history import CLEAN_APARTMENTS_SQL
from estately.plans.presets import APARTMENTS
from estately.session import output_root
from estately.sources import history_store as store
from estately.sources.tables import read_table

LISTING_URL = "https://listings.example/details/"

DEAL_RANKING_SQL = """
WITH facts AS (SELECT slug, sqm_price FROM apartment_price_history WHERE is_current),
preds AS (SELECT slug, sqm_price FROM price_predictions WHERE is_current),
dim AS (SELECT slug, sq FROM (
  SELECT slug, coalesce(square.int::DOUBLE, square.double) AS sq,
         row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC,
                            coalesce(square.int::DOUBLE, square.double) DESC NULLS LAST) AS rn
  FROM apartment_listings WHERE slug IS NOT NULL
    AND snapshot_date = (SELECT min(snapshot_date) FROM apartment_listings)) WHERE rn = 1),
j AS (SELECT f.slug, trunc(d.sq)::INTEGER AS square, f.sqm_price AS fact_sqm_price, p.sqm_price AS predicted_sqm_price,
             CASE WHEN p.sqm_price IS NULL OR p.sqm_price = 0 THEN NULL ELSE f.sqm_price / p.sqm_price END AS ratio
      FROM facts f JOIN preds p USING (slug) JOIN dim d USING (slug))
SELECT row_number() OVER (ORDER BY ratio ASC NULLS LAST, slug, fact_sqm_price, predicted_sqm_price) AS rank,
       slug, 'https://listings.example/details/' || slug AS url, square, fact_sqm_price, predicted_sqm_price, ratio
FROM j
"""

_DIM_MICRO_SQL = """
dim AS (SELECT slug, micro_district FROM (
  SELECT slug, micro_district,
         row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, micro_district ASC) AS rn
  FROM apartment_listings WHERE slug IS NOT NULL AND micro_district IS NOT NULL
    AND snapshot_date = (SELECT min(snapshot_date) FROM apartment_listings)) WHERE rn = 1)
"""

DEAL_RANKING_TOP_K_SQL = """
WITH facts AS (SELECT slug, sqm_price FROM apartment_price_history WHERE is_current),
preds AS (SELECT slug, sqm_price FROM price_predictions WHERE is_current),
""" + _DIM_MICRO_SQL + """,
j AS (SELECT d.micro_district, f.slug, f.sqm_price AS fact, p.sqm_price AS pred, f.sqm_price / p.sqm_price AS ratio
      FROM facts f JOIN preds p USING (slug) JOIN dim d USING (slug)
      WHERE p.sqm_price <> 0 AND f.sqm_price IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY micro_district ORDER BY ratio, slug, fact, pred) AS position FROM j)
SELECT micro_district, position, slug, ratio FROM r WHERE position <= 5
"""

PREDICTION_ERROR_BY_DISTRICT_SQL = """
WITH facts AS (SELECT slug, sqm_price FROM apartment_price_history WHERE is_current AND sqm_price > 0),
preds AS (SELECT slug, sqm_price FROM price_predictions WHERE is_current AND sqm_price > 0),
""" + _DIM_MICRO_SQL + """,
j AS (SELECT d.micro_district, f.sqm_price AS fact, p.sqm_price AS pred, f.sqm_price / p.sqm_price AS ratio
      FROM facts f JOIN preds p USING (slug) JOIN dim d USING (slug))
SELECT micro_district, count(*) AS n_pairs, quantile_disc(ratio, 0.5) AS median_ratio,
       avg(CASE WHEN ratio < 1 THEN 1.0 ELSE 0.0 END) AS share_below,
       avg(abs(pred - fact) / fact * 100) AS mean_abs_pct_error
FROM j GROUP BY micro_district
"""


def _earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "apartment_listings")
    first = raw.agg(F.min("snapshot_date")).first()[0]
    return raw.filter((F.col("snapshot_date") == F.lit(first)) & F.col("slug").isNotNull())


def _one_per_slug(df: DataFrame, order) -> DataFrame:
    w = Window.partitionBy("slug").orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def _current(df: DataFrame, positive: bool = False) -> DataFrame:
    out = df.filter(F.col("is_current"))
    return out.filter(F.col("sqm_price") > 0) if positive else out


def deal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings with a current price and prediction, cheapest relative to prediction first."""
    raw = _earliest_rows(spark, data_dir)
    sq = as_double(F.col("square"), raw.schema["square"].dataType)
    dim = _one_per_slug(raw.select("slug", "fetched_at", sq.alias("sq")),
                        [F.col("fetched_at").desc(), F.col("sq").desc_nulls_last()])
    facts = _current(read_table(spark, data_dir, "apartment_price_history")).select(
        "slug", F.col("sqm_price").alias("fact_sqm_price"))
    preds = _current(read_table(spark, data_dir, "price_predictions")).select(
        "slug", F.col("sqm_price").alias("predicted_sqm_price"))
    j = facts.join(preds, "slug").join(dim.select("slug", "sq"), "slug")
    j = j.select("slug", F.concat(F.lit(LISTING_URL), F.col("slug")).alias("url"),
                 truncate_to_int(F.col("sq")).alias("square"), "fact_sqm_price", "predicted_sqm_price",
                 F.when(F.col("predicted_sqm_price") != 0,
                        F.col("fact_sqm_price") / F.col("predicted_sqm_price")).alias("ratio"))
    ranked = global_row_number(j, [F.col("ratio").asc_nulls_last(), F.col("slug").asc_nulls_last(),
                                   F.col("fact_sqm_price").asc_nulls_last(),
                                   F.col("predicted_sqm_price").asc_nulls_last()])
    return ranked.select("rank", "slug", "url", "square", "fact_sqm_price", "predicted_sqm_price", "ratio")


def _ratio_pairs(spark: SparkSession, data_dir: str, positive: bool) -> DataFrame:
    raw = _earliest_rows(spark, data_dir).filter(F.col("micro_district").isNotNull())
    dim = _one_per_slug(raw.select("slug", "fetched_at", "micro_district"),
                        [F.col("fetched_at").desc(), F.col("micro_district").asc()])
    facts = _current(read_table(spark, data_dir, "apartment_price_history"), positive).select(
        "slug", F.col("sqm_price").alias("fact"))
    preds = _current(read_table(spark, data_dir, "price_predictions"), positive).select(
        "slug", F.col("sqm_price").alias("pred"))
    j = facts.join(preds, "slug").join(dim.select("slug", "micro_district"), "slug")
    return j.withColumn("ratio", F.when(F.col("pred") != 0, F.col("fact") / F.col("pred")))


def deal_ranking_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` listings per micro-district priced lowest relative to prediction."""
    j = _ratio_pairs(spark, data_dir, positive=False).filter(F.col("ratio").isNotNull())
    top = top_k_per_group(j, ["micro_district"], [F.col("ratio"), F.col("slug"), F.col("fact"), F.col("pred")], k)
    return top.select("micro_district", F.col("position").cast("int"), "slug", "ratio")


def prediction_error_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far current predictions sit from current asking unit prices, per micro-district."""
    j = _ratio_pairs(spark, data_dir, positive=True)
    stats = j.groupBy("micro_district").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.when(F.col("ratio") < 1, 1.0).otherwise(0.0)).alias("share_below"),
        F.avg(F.abs(F.col("pred") - F.col("fact")) / F.col("fact") * 100).alias("mean_abs_pct_error"))
    medians = group_quantile(j, ["micro_district"], "ratio", 0.5, "median_ratio")
    return stats.join(medians, "micro_district", "left").select(
        "micro_district", "n_pairs", "median_ratio", "share_below", "mean_abs_pct_error")


# ---- price prediction -------------------------------------------------------------

PREDICTION_HISTORY = history_schema(["slug"], ["sqm_price"])
#: A location's own median weighs as its number of training listings, the wider area's as this many.
PRIOR_ROWS = 5


def latest_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's clean row on its latest snapshot date, with its unit price."""
    clean = clean_listings(read_table(spark, data_dir, "apartment_listings"), APARTMENTS)
    return _one_per_slug(clean, [F.col("snapshot_date").desc()])


def is_training_slug(slug_col) -> F.Column:
    """Listings whose 8-digit key suffix is even train the model; odd ones are scored."""
    suffix = F.regexp_extract(slug_col, r"(\d{8})$", 1).try_cast("bigint")
    return suffix % 2 == 0


def fit_location_medians(train: DataFrame, target: str = "sqm_price"):
    """Learn the median unit price per micro-district, district and whole market.

    Medians come from bounded sketches (rank error one in ten thousand), so no task holds a location's
    listings. Returns two small tables (one row per location, with its listings) and the market's median.
    """
    median = F.percentile_approx(target, 0.5, 10_000)
    micro = train.groupBy("micro_district").agg(median.alias("_micro"), F.count(target).alias("_micro_rows"))
    district = train.groupBy("district").agg(median.alias("_district"), F.count(target).alias("_district_rows"))
    return micro, district, train.agg(median).first()[0]


def predict_location_medians(rows: DataFrame, model) -> DataFrame:
    """Predicted unit price: each location's median, drawn towards that of the wider area if it has few listings."""
    micro, district, market = model
    wider = F.lit(market).cast("double")
    for level in ("_district", "_micro"):
        own = F.coalesce(F.col(f"{level}_rows"), F.lit(0))
        wider = (own * F.coalesce(F.col(level), F.lit(0.0)) + PRIOR_ROWS * wider) / (own + PRIOR_ROWS)
    out = rows.join(micro, "micro_district", "left").join(district, "district", "left")
    return out.withColumn("predicted_sqm_price", wider).drop("_micro", "_micro_rows", "_district", "_district_rows")


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scored listing's unit price from its location, learned on training listings.

    The predictions are merged into a versioned table keyed by slug (one version per
    model run that changes a prediction) and returned for the scored listings.
    """
    rows = latest_clean_rows(spark, data_dir).select("slug", "snapshot_date", "district", "micro_district", "sqm_price")
    train = rows.filter(is_training_slug(F.col("slug")))
    scored = rows.filter(~is_training_slug(F.col("slug")))
    model = fit_location_medians(train)
    preds = predict_location_medians(scored.drop("sqm_price"), model).filter(F.col("predicted_sqm_price") > 0)
    as_of = read_table(spark, data_dir, "apartment_listings").agg(F.max("snapshot_date")).first()[0]
    root = output_root(spark, "price_predictions", data_dir)
    prior, seq, _ = store.open_for_merge(spark, root, PREDICTION_HISTORY, before=as_of.isoformat())
    snap = preds.select("slug", F.col("predicted_sqm_price").alias("sqm_price"))
    merged = merge_open_versions(prior, snap, keys=["slug"], fields=["sqm_price"], as_of=utc_midnight(F.lit(as_of)))
    written = store.write_history(spark, root, as_of.isoformat(), merged, PREDICTION_HISTORY, seq=seq)
    return written.filter(F.col("is_current")).select("slug", F.col("sqm_price").alias("predicted_sqm_price"))



PREDICTION_BACKTEST_SQL = CLEAN_APARTMENTS_SQL + """
, pairs AS (SELECT p.model_version, c.slug, p.sqm_price AS predicted, c.sqm_price AS actual
            FROM clean c JOIN price_predictions p ON p.slug = c.slug AND p.sqm_price > 0
              AND p.effective_from <= c.snapshot_date::TIMESTAMP AT TIME ZONE 'UTC'
              AND (p.effective_to IS NULL OR p.effective_to > c.snapshot_date::TIMESTAMP AT TIME ZONE 'UTC'))
SELECT model_version, count(*) AS n_pairs, count(DISTINCT slug) AS n_slugs,
       quantile_disc(abs(predicted - actual) / actual * 100, 0.5) AS median_abs_pct_error,
       avg((predicted > actual)::INT) AS share_over
FROM pairs GROUP BY model_version
"""


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version judged by the asking prices seen while its predictions were in force."""
    clean = clean_listings(read_table(spark, data_dir, "apartment_listings"), APARTMENTS)
    clean = clean.select("slug", utc_midnight(F.col("snapshot_date")).alias("_at"), F.col("sqm_price").alias("_actual"))
    predictions = read_table(spark, data_dir, "price_predictions").filter(F.col("sqm_price") > 0)
    pairs = (clean.join(predictions, "slug")
             .filter((F.col("effective_from") <= F.col("_at"))
                     & (F.col("effective_to").isNull() | (F.col("effective_to") > F.col("_at"))))
             .select("model_version", "slug", (F.col("sqm_price") > F.col("_actual")).cast("int").alias("_over"),
                     (F.abs(F.col("sqm_price") - F.col("_actual")) / F.col("_actual") * 100).alias("_error")))
    medians = group_quantile(pairs, ["model_version"], "_error", 0.5, "median_abs_pct_error")
    counts = pairs.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_pairs"), F.countDistinct("slug").alias("n_slugs"),
                                                F.avg("_over").alias("share_over"))
    return counts.join(medians, "model_version").select("model_version", "n_pairs", "n_slugs", "median_abs_pct_error", "share_over")
