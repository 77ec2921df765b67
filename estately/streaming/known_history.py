"""A price history that stays right when rows or whole days land late, and remembers what it said before.

Listings are read as a stream in landing order. For each landing date, the history is run again from the earliest
snapshot date that got rows on, so a late day takes its place between the days recorded before; what lies before it
is neither read nor written. The versions that this adds and takes away are logged, and from the log follows
when each version was known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.functions.columns import utc_date, utc_midnight
from estately.operators.history import replay_parts, snapshot_calendar
from estately.operators.normalize import clean_listings
from estately.plans.presets import APARTMENTS
from estately.sources import history_store as store
from estately.sources.tables import APARTMENT_LISTINGS, APARTMENT_PRICE_HISTORY

VERSION = ["slug", "sqm_price", "sqm_price_change", "effective_from", "effective_to"]


class KnownHistory:
    """The stored state under ``root``: landed rows, the history as now known, and the log of its changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def taken_in(self) -> tuple[dt.date | None, int]:
        """The last landing date taken in, and the last history run that belongs to it.

        Runs after that one come from an attempt that was stopped and don't count.
        """
        last = store.recorded(self.spark, f"{self.root}/landings")
        return (dt.date.fromisoformat(last[-1]["label"]), int(last[-1]["path"])) if last else (None, -1)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the rows of new files and take in every landing date but the newest, whose rows may go on arriving."""
        path = f"{self.root}/landed/batch={batch_id}"
        (batch.withColumn("landed", utc_date(F.col("fetched_at"))).write.mode("overwrite")
         .partitionBy("landed", "snapshot_date").parquet(path))
        self.take_in(final=False)

    def take_in(self, final: bool = True) -> None:
        """Take in the landing dates not recorded yet, with ``final`` the newest too."""
        rows = self.spark.read.parquet(f"{self.root}/landed")
        days: dict = {}
        for row in rows.select("landed", "snapshot_date").distinct().collect():
            days.setdefault(row["landed"], []).append(row["snapshot_date"])
        done, _ = self.taken_in()
        for landed in sorted(days)[:None if final else -1]:
            if done is None or landed > done:
                self._take_in(rows.filter(F.col("landed") <= F.lit(landed)), landed, min(days[landed]))

    def _take_in(self, rows: DataFrame, landed: dt.date, since: dt.date) -> None:
        """Run the history again from ``since`` on with all rows landed so far, and log what changed."""
        root, schema, upto = f"{self.root}/history", APARTMENT_PRICE_HISTORY, self.taken_in()[1]
        before = store.read_history(self.spark, root, schema, upto=upto)
        rows = rows.filter(F.col("snapshot_date") >= F.lit(since)).drop("landed", "batch")
        calendar = snapshot_calendar(rows)
        dates = [row["snapshot_date"].isoformat() for row in calendar.orderBy("day_idx").collect()]
        open_versions, seq, _ = store.open_for_merge(self.spark, root, schema, before=dates[0], upto=upto)
        clean = clean_listings(rows, APARTMENTS).select("snapshot_date", "slug", "sqm_price")
        parts = replay_parts(open_versions, clean, calendar, keys=["slug"], fields=["sqm_price"])
        after = store.write_history_days(self.spark, root, parts, schema, dates, first_seq=seq)

        def touched(history: DataFrame, sign: int) -> DataFrame:
            late = F.col("effective_to").isNull() | (F.col("effective_to") >= utc_midnight(F.lit(since)))
            return history.filter(late).select(*VERSION, F.lit(sign).alias("sign"))

        changes = touched(after, 1).union(touched(before, -1)).groupBy(*VERSION).agg(F.sum("sign").alias("sign"))
        changes.filter("sign != 0").write.mode("overwrite").parquet(f"{self.root}/changes/known={landed.isoformat()}")
        store.record(self.spark, f"{self.root}/landings", [(landed.isoformat(), str(seq + len(dates) - 1), seq, None)])

    def versions(self) -> DataFrame:
        """Every version with the landing dates from which and until which the history held it."""
        changes = self.spark.read.parquet(f"{self.root}/changes")
        later = F.lead("known").over(Window.partitionBy(*VERSION).orderBy("known"))
        return (changes.withColumn("known_to", later).filter("sign = 1")
                .select(*VERSION, F.col("known").alias("known_from"), "known_to"))


def follow_landings(spark: SparkSession, source: str, root: str, final: bool = True) -> DataFrame:
    """Take in all files landed under the pattern ``source`` since the last call; the versions as known over time.

    With ``final`` the newest landing date counts as complete; rows for it that land later aren't taken in.
    """
    known = KnownHistory(spark, root)
    stream = spark.readStream.schema(APARTMENT_LISTINGS).parquet(source)
    query = (stream.writeStream.foreachBatch(known.process_batch).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    known.take_in(final)
    return known.versions()
