"""Incremental folds of landed apartment snapshots into the price and summary histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.operators.impute import truncate_area
from estately.operators.normalize import clean_listings
from estately.operators.summary import apartment_market_summary
from estately.operators.history import history_schema
from estately.plans.presets import APARTMENTS
from estately.session import new_run_dir, output_root
from estately.sources.tables import APARTMENT_LISTINGS, APARTMENT_PRICE_HISTORY
from estately.streaming.incremental import SnapshotFolder, fold_stream, price_merge
from estately.streaming.known_history import follow_landings


def _source(data_dir: str):
    return data_dir.rstrip("/"), "apartment_listings*.parquet"


def _clean_prices(day_rows: DataFrame) -> DataFrame:
    return clean_listings(day_rows, APARTMENTS).select("slug", "sqm_price")


def _clean_summary(day_rows: DataFrame) -> DataFrame:
    return apartment_market_summary(truncate_area(clean_listings(day_rows, APARTMENTS)))


def incremental_snapshots(spark: SparkSession, data_dir: str, root: str | None = None,
                          final: bool = True) -> DataFrame:
    """Fold apartment snapshots into the unit-price history as they land, once each.

    ``final`` merges the newest date when the landed files are drained.
    """
    root = root or output_root(spark, "incremental_snapshots", data_dir)
    folder = SnapshotFolder(spark, root, APARTMENT_PRICE_HISTORY, price_merge(_clean_prices, ["slug"], ["sqm_price"]))
    src, glob = _source(data_dir)
    return fold_stream(spark, src, glob, APARTMENT_LISTINGS, folder, final=final)


def incremental_summary_history(spark: SparkSession, data_dir: str, root: str | None = None,
                                final: bool = True) -> DataFrame:
    """Fold each landed apartment snapshot into the market-summary history, once each."""
    root = root or output_root(spark, "incremental_summary_history", data_dir)
    fields = ["object_count", "total_price", "total_square"]
    schema = history_schema(["slug"], fields, {"total_square": T.LongType()})
    folder = SnapshotFolder(spark, root, schema, price_merge(_clean_summary, ["slug"], fields))
    src, glob = _source(data_dir)
    return fold_stream(spark, src, glob, APARTMENT_LISTINGS, folder, final=final)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows a fold rejected as late, per snapshot date."""
    folder = SnapshotFolder(spark, root, APARTMENT_PRICE_HISTORY, None)
    return folder.rejected().groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_rejected"))



def price_history_as_known(spark: SparkSession, data_dir: str, root: str | None = None, final: bool = True) -> DataFrame:
    """The unit-price history with late rows and days in their place, and what it said before they landed.

    One row per version and unbroken run of landing dates at which the history held it. To go on with files that
    have landed since, pass the same ``root`` (a new one by default).
    """
    return follow_landings(spark, "/".join(_source(data_dir)), root or new_run_dir(spark, "known_history"), final)
