"""Declared schemas of the listing tables and a reader that imposes them.

Reading with a declared schema keeps jobs independent of what a given day's files
happen to contain and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CHOICE_AREA = T.StructType([
    T.StructField("int", T.IntegerType()),
    T.StructField("double", T.DoubleType()),
])

APARTMENT_LISTINGS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("slug", T.StringType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("document", T.ArrayType(T.IntegerType())),
    T.StructField("district", T.IntegerType()),
    T.StructField("micro_district", T.IntegerType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("prices", T.ArrayType(T.StructType([
        T.StructField("price", T.StructType([
            T.StructField("int", T.IntegerType()),
            T.StructField("long", T.LongType()),
            T.StructField("double", T.DoubleType()),
        ])),
        T.StructField("m2_price", T.DoubleType()),
    ]))),
    T.StructField("square", _CHOICE_AREA),
    T.StructField("kitchen_square", _CHOICE_AREA),
    T.StructField("ceiling_height", _CHOICE_AREA),
    T.StructField("toilet", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("floors", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("serie", T.IntegerType()),
    T.StructField("condition", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

PLOT_LISTINGS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("slug", T.StringType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("region", T.IntegerType()),
    T.StructField("document", T.ArrayType(T.IntegerType())),
    T.StructField("land_location", T.ArrayType(T.IntegerType())),
    T.StructField("district", T.IntegerType()),
    T.StructField("micro_district", T.IntegerType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("prices", T.ArrayType(T.StructType([
        T.StructField("price", T.StructType([
            T.StructField("int", T.IntegerType()),
            T.StructField("long", T.LongType()),
        ])),
        T.StructField("are_price", T.DoubleType()),
    ]))),
    T.StructField("land_square", _CHOICE_AREA),
    T.StructField("description", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reply", T.StringType()),
])

PRICE_PREDICTIONS = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("sqm_price", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("effective_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])

APARTMENT_PRICE_HISTORY = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("sqm_price", T.DoubleType()),
    T.StructField("sqm_price_change", T.DoubleType()),
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("effective_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])

PLOT_PRICE_HISTORY = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("are_price", T.DoubleType()),
    T.StructField("are_price_change", T.DoubleType()),
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("effective_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])

SCHEMAS = {
    "apartment_listings": APARTMENT_LISTINGS,
    "plot_listings": PLOT_LISTINGS,
    "feed_pages": FEED_PAGES,
    "model_replies": MODEL_REPLIES,
    "price_predictions": PRICE_PREDICTIONS,
    "apartment_price_history": APARTMENT_PRICE_HISTORY,
    "plot_price_history": PLOT_PRICE_HISTORY,
}

#: The listing-domain tables, in the order reports list them.
LISTING_TABLES = tuple(name for name in SCHEMAS if name != "plot_price_history")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the listing tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names=LISTING_TABLES) -> list[str]:
    """Make the tables queryable by name in ``spark.sql`` (session-scoped views)."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)
