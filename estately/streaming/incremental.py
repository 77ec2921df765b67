"""Fold listing snapshots into a history as their rows land, once per date, in order.

A snapshot is a whole market: a listing missing from it is delisted. So a date can
only be merged when it is complete, which the feed signals by the first row of any
later date arriving. The stream (Structured Streaming over the landing folder,
``trigger(availableNow=True)``) therefore

* accepts a row of date ``d`` while no row of a later date has arrived before it,
  and stages it;
* rejects rows of a date that was already closed (late rows), recording them;
* merges every staged date that a later date has closed, in date order, writing a
  new history version per date;
* merges the last open date when the stream has drained.

Progress lives in storage: the stream checkpoint, the staged and rejected rows
(written per micro-batch, so a replayed batch overwrites its own output; staged rows
are partitioned by date, so a merge reads only its own date), a small progress table
(per batch: watermark and the dates it staged) and the history's manifest, whose newest
label is the last merged date. A restart never merges a date twice, and the work per
batch does not grow with the length of the feed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.functions.columns import utc_midnight
from estately.operators.history import merge_open_versions
from estately.sources import history_store as store

MergeFn = Callable[[DataFrame, DataFrame, object], DataFrame]

_PROGRESS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("watermark", T.DateType()),
    T.StructField("staged_dates", T.ArrayType(T.DateType())),
])


class SnapshotFolder:
    """State and merge logic of one incremental fold (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str, history_schema: T.StructType, merge: MergeFn):
        self.spark, self.root, self.history_schema, self.merge = spark, root, history_schema, merge

    # -- stored state ---------------------------------------------------------------
    def _progress(self) -> DataFrame:
        return store.read_or_empty(self.spark, f"{self.root}/progress", _PROGRESS)

    def _state(self):
        """``(last processed batch, watermark)`` from the progress table."""
        row = self._progress().agg(F.max("batch_id"), F.max("watermark")).first()
        return row[0], row[1]

    def staged_dates(self) -> list:
        """Dates with staged rows, from the progress table (one row per batch)."""
        rows = self._progress().select(F.explode("staged_dates").alias("d")).distinct().collect()
        return sorted(r[0] for r in rows)

    def merged_upto(self):
        last = store.latest_run(self.spark, f"{self.root}/history")
        return None if last is None else last[0]

    def history(self) -> DataFrame:
        return store.read_history(self.spark, f"{self.root}/history", self.history_schema)

    def open_versions(self) -> DataFrame:
        return store.read_open(self.spark, f"{self.root}/history", self.history_schema)

    # -- per micro-batch ------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        done, wm = self._state()
        if done is not None and batch_id <= done:
            return
        rows = batch.filter(F.col("snapshot_date").isNotNull())
        firsts = {r[0]: r[1] for r in rows.groupBy("snapshot_date").agg(F.min("fetched_at")).collect()}
        # cutoff(d): first arrival of any later date in this batch (one value per date)
        cutoff, later_first = {}, None
        for d in sorted(firsts, reverse=True):
            cutoff[d] = later_first
            later_first = firsts[d] if later_first is None else min(later_first, firsts[d])
        cut = F.lit(None).cast("timestamp")
        for d, c in cutoff.items():
            if c is not None:
                cut = F.when(F.col("snapshot_date") == F.lit(d), F.lit(c)).otherwise(cut)
        open_date = F.lit(True) if wm is None else F.col("snapshot_date") >= F.lit(wm)
        accepted = open_date & (cut.isNull() | (F.col("fetched_at") < cut))
        # a date has accepted rows when its first row came before its cutoff
        staged_now = [d for d in firsts if (wm is None or d >= wm)
                      and (cutoff[d] is None or firsts[d] < cutoff[d])]
        tagged = rows.withColumn("_accepted", accepted)
        (tagged.filter("_accepted").drop("_accepted").write.mode("overwrite")
         .partitionBy("snapshot_date").parquet(f"{self.root}/staging/batch={batch_id}"))
        tagged.filter(~F.col("_accepted")).drop("_accepted").write.mode("overwrite").parquet(
            f"{self.root}/rejected/batch={batch_id}")
        seen = list(firsts) + ([wm] if wm is not None else [])
        new_wm = max(seen) if seen else None
        if new_wm is not None:
            self.merge_closed(before=new_wm, also=staged_now)
        self.spark.createDataFrame([(batch_id, new_wm, staged_now)], _PROGRESS).write.mode("append").parquet(
            f"{self.root}/progress")

    def staged_rows(self, date) -> DataFrame:
        """Staged rows of one date; partition pruning reads only that date's files."""
        staged = self.spark.read.parquet(f"{self.root}/staging")
        return staged.filter(F.col("snapshot_date") == F.lit(date)).drop("batch")

    def merge_closed(self, before=None, also=()) -> None:
        """Merge every staged date after the last merged one (and before ``before``).

        ``also`` adds dates staged by the batch being processed, not yet in the
        progress table.
        """
        done = self.merged_upto()
        dates = sorted(set(self.staged_dates()) | set(also))
        for d in dates:
            if (done is not None and d.isoformat() <= done) or (before is not None and d >= before):
                continue
            open_v, seq, base = store.open_for_merge(self.spark, f"{self.root}/history", self.history_schema)
            merged = self.merge(open_v, self.staged_rows(d), d)
            store.write_history(self.spark, f"{self.root}/history", d.isoformat(), merged, self.history_schema,
                                base=base, seq=seq)

    def rejected(self) -> DataFrame:
        return store.read_or_empty(self.spark, f"{self.root}/rejected",
                                   T.StructType([T.StructField("snapshot_date", T.DateType())]))


def fold_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: T.StructType,
                folder: SnapshotFolder, final: bool = True) -> DataFrame:
    """Run the fold over every file landed so far under ``source_dir`` and return the
    resulting history. Files already processed (per the checkpoint) are skipped.

    With ``final`` the newest date is merged once the landed files are drained (no
    later date will come); otherwise it stays staged until a later date arrives.
    """
    # All files that have landed form one batch, so rows are judged by landing time, not by file. The
    # pattern matches files and folders of part files.
    stream = spark.readStream.schema(schema).parquet(f"{source_dir}/{file_glob}")
    query = (stream.writeStream.foreachBatch(folder.process_batch)
             .option("checkpointLocation", f"{folder.root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if final:
        folder.merge_closed()
    return folder.history()


def price_merge(clean: Callable[[DataFrame], DataFrame], keys, fields) -> MergeFn:
    """A per-date merge: clean that date's raw rows, then merge them into the open
    versions at 00:00 UTC."""
    def merge(open_versions: DataFrame, day_rows: DataFrame, date) -> DataFrame:
        snap = clean(day_rows)
        return merge_open_versions(open_versions, snap, keys=keys, fields=fields,
                                   as_of=utc_midnight(F.lit(date).cast("date")))
    return merge
