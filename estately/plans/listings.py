"""Listing cleaning reports: valid rows, search filters, typed snapshots, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.functions.columns import date_lit, utc_instant_lit
from estately.operators.impute import impute_apartment_attributes, truncate_area
from estately.operators.normalize import (
    clean_listings, flatten_apartments, flatten_plots, search_filter as _search, valid_listings,
)
from estately.plans.presets import APARTMENTS, PLOTS
from estately.sources.tables import read_table

DEFAULT_DATE = "2026-03-02"
DEFAULT_AS_OF = "2026-03-16T00:00:00+00:00"

# Reference SQL (DuckDB) for a plot's purpose. DuckDB's list_contains is false where
# Spark's array_contains is NULL (code absent, a NULL element present); model that.
_HAS_NULL = "len(list_filter(document, lambda x: x IS NULL)) > 0"
_HAS = ("(CASE WHEN list_contains(document, {c}) THEN TRUE "
        "WHEN " + _HAS_NULL + " THEN NULL ELSE FALSE END)")
PURPOSE_SQL = ("CASE WHEN " + _HAS.format(c=6) + " AND NOT " + _HAS.format(c=7) + " THEN 'construction' "
               "WHEN " + _HAS.format(c=7) + " AND NOT " + _HAS.format(c=6) + " THEN 'sown' END")

# Reference SQL (DuckDB) for the shared first steps: typed columns, one copy per
# listing and date (latest seller edit, then lowest price), usable rows only.
VALID_APARTMENTS_SQL = """
WITH flat AS (
  SELECT snapshot_date, fetched_at, slug, district, micro_district, rooms, description,
         kitchen_square, ceiling_height, toilet, longitude, latitude,
         coalesce(struct_extract(struct_extract(prices[2], 'price'), 'int')::DOUBLE,
                  struct_extract(struct_extract(prices[2], 'price'), 'long')::DOUBLE,
                  struct_extract(struct_extract(prices[2], 'price'), 'double')) AS price,
         struct_extract(prices[2], 'm2_price') AS m2_price,
         coalesce(struct_extract(square, 'int')::DOUBLE, struct_extract(square, 'double')) AS area,
         coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(updated_at, '%d.%m.%Y %H:%M')) AS src_ts
  FROM apartment_listings WHERE slug IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, slug
                               ORDER BY src_ts DESC NULLS LAST, price ASC NULLS LAST,
                                        fetched_at DESC NULLS LAST, micro_district ASC NULLS LAST,
                                        m2_price ASC NULLS LAST, area ASC NULLS LAST, district ASC NULLS LAST,
                                        rooms ASC NULLS LAST, longitude ASC NULLS LAST,
                                        latitude ASC NULLS LAST) AS rn
  FROM flat),
valid AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND m2_price > 0 AND area > 0 AND micro_district IS NOT NULL)
"""

VALID_PLOTS_SQL = ("""
WITH flat AS (
  SELECT snapshot_date, fetched_at, slug, district, micro_district, document, longitude, latitude, description,
         coalesce(struct_extract(struct_extract(prices[2], 'price'), 'int')::DOUBLE,
                  struct_extract(struct_extract(prices[2], 'price'), 'long')::DOUBLE) AS price,
         struct_extract(prices[2], 'are_price') AS are_price,
         coalesce(struct_extract(land_square, 'int')::DOUBLE, struct_extract(land_square, 'double')) AS area,
         coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(updated_at, '%d.%m.%Y %H:%M')) AS src_ts,
         {purpose} AS purpose
  FROM plot_listings WHERE slug IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, slug
                               ORDER BY src_ts DESC NULLS LAST, price ASC NULLS LAST,
                                        fetched_at DESC NULLS LAST, micro_district ASC NULLS LAST,
                                        are_price ASC NULLS LAST, area ASC NULLS LAST, district ASC NULLS LAST,
                                        longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
  FROM flat),
valid AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND are_price > 0 AND area > 0 AND micro_district IS NOT NULL AND purpose IS NOT NULL)
""").replace("{purpose}", PURPOSE_SQL)

APARTMENT_VALID_LISTINGS_SQL = VALID_APARTMENTS_SQL + """
SELECT snapshot_date, slug, price AS price_usd, m2_price AS sqm_price, area AS square,
       district, micro_district, rooms
FROM valid
"""

PLOT_VALID_LISTINGS_SQL = VALID_PLOTS_SQL + """
SELECT snapshot_date, slug, price AS price_usd, are_price, area AS land_square, purpose,
       district, micro_district
FROM valid
"""

SEARCH_FILTER_SQL = """
SELECT snapshot_date, slug, latitude, longitude FROM apartment_listings
WHERE latitude BETWEEN 42.718768102606326 AND 42.90765713919232
  AND longitude BETWEEN 74.36988830566408 AND 74.72694396972658
  AND type_id IN (1) AND category = 1 AND list_has_any(document, [4])
"""

PLOT_SEARCH_FILTER_SQL = """
SELECT snapshot_date, slug, latitude, longitude FROM plot_listings
WHERE latitude BETWEEN 42.4 AND 43.3 AND longitude BETWEEN 73.4 AND 76.0
  AND type_id IN (1) AND category = 5 AND region = 1
  AND list_has_any(document, [1, 2, 6, 7, 8])
"""

APARTMENT_IMPUTE_SQL = VALID_APARTMENTS_SQL + """
, banded AS (
  SELECT slug, price / area AS sqm_price, trunc(area)::INTEGER AS square,
         coalesce(struct_extract(kitchen_square, 'int')::DOUBLE, struct_extract(kitchen_square, 'double')) AS k,
         coalesce(struct_extract(ceiling_height, 'int')::DOUBLE, struct_extract(ceiling_height, 'double')) AS c,
         toilet
  FROM valid WHERE snapshot_date = DATE '2026-03-02' AND price / area > 300 AND price / area < 2500)
SELECT slug, square, sqm_price,
       coalesce(k, CASE WHEN square > 120 THEN 15.0 WHEN square < 70 THEN 6.0
                        ELSE round(square * 0.15::DECIMAL(4,2))::DOUBLE END) AS kitchen_square,
       coalesce(c, 3.0) AS ceiling_height,
       coalesce(toilet, CASE WHEN square > 140 THEN 3 WHEN square > 75 THEN 2 ELSE 1 END) AS toilet
FROM banded
"""

PLOT_BAND_FILTER_SQL = VALID_PLOTS_SQL + """
SELECT slug, purpose, price / area AS are_price, area AS land_square
FROM valid
WHERE snapshot_date = DATE '2026-03-02'
  AND (purpose = 'sown' OR (price / area > 3000 AND price / area < 100000))
"""

SNAPSHOT_SCAN_SQL = """
SELECT slug, snapshot_date,
       coalesce(struct_extract(struct_extract(prices[2], 'price'), 'int')::DOUBLE,
                struct_extract(struct_extract(prices[2], 'price'), 'long')::DOUBLE,
                struct_extract(struct_extract(prices[2], 'price'), 'double')) AS price,
       struct_extract(prices[2], 'm2_price') AS sqm_price,
       coalesce(struct_extract(square, 'int')::DOUBLE, struct_extract(square, 'double')) AS square,
       coalesce(struct_extract(kitchen_square, 'int')::DOUBLE, struct_extract(kitchen_square, 'double')) AS kitchen_square,
       coalesce(struct_extract(ceiling_height, 'int')::DOUBLE, struct_extract(ceiling_height, 'double')) AS ceiling_height,
       district, micro_district, rooms, description
FROM apartment_listings WHERE snapshot_date = DATE '2026-03-02'
"""

_SOURCE_TS_SQL = ("coalesce(try_strptime(updated_at || ' +06:00', '%Y-%m-%d %H:%M:%S %z'), "
                  "try_strptime(updated_at || ' +06:00', '%d.%m.%Y %H:%M %z'))")

APARTMENT_NORMALIZE_SQL = """
SELECT slug, snapshot_date, longitude, latitude, struct_extract(prices[2], 'm2_price') AS sqm_price,
       coalesce(struct_extract(struct_extract(prices[2], 'price'), 'int')::DOUBLE,
                struct_extract(struct_extract(prices[2], 'price'), 'long')::DOUBLE,
                struct_extract(struct_extract(prices[2], 'price'), 'double')) AS price_usd,
       coalesce(struct_extract(square, 'int')::DOUBLE, struct_extract(square, 'double')) AS square,
       coalesce(struct_extract(kitchen_square, 'int')::DOUBLE, struct_extract(kitchen_square, 'double')) AS kitchen_square,
       floor, floors, district, micro_district, description,
       TIMESTAMPTZ '2026-03-16 00:00:00+00' AS updated_at, {ts} AS source_updated_at,
       year, toilet, serie, rooms, condition,
       coalesce(struct_extract(ceiling_height, 'int')::DOUBLE, struct_extract(ceiling_height, 'double')) AS ceiling_height
FROM apartment_listings
""".replace("{ts}", _SOURCE_TS_SQL)

PLOT_NORMALIZE_SQL = """
SELECT slug, snapshot_date, district, {purpose} AS purpose, longitude, latitude,
       coalesce(struct_extract(struct_extract(prices[2], 'price'), 'int')::DOUBLE,
                struct_extract(struct_extract(prices[2], 'price'), 'long')::DOUBLE) AS price_usd,
       struct_extract(prices[2], 'are_price') AS are_price,
       coalesce(struct_extract(land_square, 'int')::DOUBLE, struct_extract(land_square, 'double')) AS land_square,
       micro_district, document, land_location
FROM plot_listings
""".replace("{purpose}", PURPOSE_SQL)

PLOT_PURPOSE_SQL = """
SELECT document, {purpose} AS purpose, count(*) AS n_rows
FROM plot_listings GROUP BY document
""".replace("{purpose}", PURPOSE_SQL)

def apartment_valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable row per apartment listing and snapshot date, over all dates."""
    v = valid_listings(read_table(spark, data_dir, "apartment_listings"), APARTMENTS)
    return v.select("snapshot_date", "slug", "price_usd", "sqm_price", "square",
                    "district", "micro_district", "rooms")


def plot_valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable row per plot listing and snapshot date, with its purpose."""
    v = valid_listings(read_table(spark, data_dir, "plot_listings"), PLOTS)
    return v.select("snapshot_date", "slug", "price_usd", "are_price", "land_square", "purpose",
                    "district", "micro_district")


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment rows inside the marketplace search's map box and attribute conditions."""
    raw = read_table(spark, data_dir, "apartment_listings")
    return _search(raw, APARTMENTS).select("snapshot_date", "slug", "latitude", "longitude")


def plot_search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot rows inside the land search's map box and attribute conditions."""
    raw = read_table(spark, data_dir, "plot_listings")
    return _search(raw, PLOTS).select("snapshot_date", "slug", "latitude", "longitude")


def apartment_impute(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One date's banded apartments with kitchen, ceiling and toilet filled from area."""
    clean = clean_listings(read_table(spark, data_dir, "apartment_listings"), APARTMENTS, date)
    out = impute_apartment_attributes(truncate_area(clean))
    return out.select("slug", "square", "sqm_price", "kitchen_square", "ceiling_height", "toilet")


def plot_band_filter(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One date's valid plots inside the per-are price band; sown land exempt."""
    clean = clean_listings(read_table(spark, data_dir, "plot_listings"), PLOTS, date)
    return clean.select("slug", "purpose", "are_price", "land_square")


def snapshot_scan(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One day's apartment snapshot as flat typed rows, nothing dropped."""
    raw = read_table(spark, data_dir, "apartment_listings").filter(F.col("snapshot_date") == date_lit(date))
    flat = flatten_apartments(raw)
    return flat.select("slug", "snapshot_date", F.col("price_usd").alias("price"), "sqm_price", "square",
                       "kitchen_square", "ceiling_height", "district", "micro_district", "rooms",
                       "description")


def apartment_normalize(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every apartment row in the dimension's columns, stamped with the run time."""
    flat = flatten_apartments(read_table(spark, data_dir, "apartment_listings"))
    return flat.select(
        "slug", "snapshot_date", "longitude", "latitude", "sqm_price", "price_usd", "square",
        "kitchen_square", "floor", "floors", "district", "micro_district", "description",
        utc_instant_lit(as_of).alias("updated_at"), "source_updated_at", "year", "toilet", "serie",
        "rooms", "condition", "ceiling_height")


def plot_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plot row in the plot dimension's columns with its purpose."""
    flat = flatten_plots(read_table(spark, data_dir, "plot_listings"))
    return flat.select("slug", "snapshot_date", "district", "purpose", "longitude", "latitude",
                       "price_usd", "are_price", "land_square", "micro_district", "document",
                       "land_location")


def plot_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct document-code list with its purpose and row count."""
    from estately.functions.columns import plot_purpose as purpose_of
    raw = read_table(spark, data_dir, "plot_listings")
    return (raw.groupBy("document").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("document", purpose_of(F.col("document")).alias("purpose"), "n_rows"))

