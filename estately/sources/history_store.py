"""Versioned tables: every run writes new files and then records them in a manifest.

A table is read and rewritten by the same run, so writing over the folder being read
would destroy it. Instead each run writes new files and then appends a row to the
Parquet manifest ``<root>/manifest``. A run that dies before recording leaves unreferenced
files and the previous version intact, so any run can be repeated. Runs are labelled by day:
a day that is run again takes the place of what was recorded for it, and goes on from the day before.

Plain tables (:func:`write_run`) write a whole new folder per run. Type-2 histories
(:func:`write_history`) only grow at the open end: a write holds the versions it leaves open and
those it closed, each once, with the runs in which it opened and closed (``since``, ``until``).
The history as of a run is what earlier runs closed, what is open in its own write, and the closed
versions of the table that the first run started from, if any.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("base_path", T.StringType()),
])


def _missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; only a missing path gives an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise


def runs(spark: SparkSession, root: str) -> DataFrame:
    """All recorded runs of a versioned table (empty before the first)."""
    return read_or_empty(spark, f"{root}/manifest", MANIFEST_SCHEMA)


def recorded(spark: SparkSession, root: str, before: str | None = None, upto: int | None = None) -> list:
    """The runs that count, in order (one manifest row for each), if given only those of labels below ``before``.

    A run replaces all earlier ones of its own and later labels. Runs numbered after ``upto`` aren't seen.
    """
    kept, all_runs = [], runs(spark, root)
    for row in (all_runs if upto is None else all_runs.filter(F.col("seq") <= upto)).orderBy("seq", "written_at").collect():
        kept = [r for r in kept if r["label"] < row["label"]] + [row]
    return [r for r in kept if before is None or r["label"] < before]


def latest_run(spark: SparkSession, root: str):
    """``(label, path)`` of the newest recorded run, or ``None``."""
    kept = recorded(spark, root)
    return (kept[-1]["label"], kept[-1]["path"]) if kept else None


def next_seq(spark: SparkSession, root: str) -> int:
    """Sequence number the next recorded run of ``root`` gets."""
    prior = runs(spark, root).agg(F.max("seq")).first()[0]
    return 0 if prior is None else prior + 1


def write_run(spark: SparkSession, df: DataFrame, root: str, label: str, *, partition_by=None,
              seq: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return it re-read.

    ``seq`` may be passed by a caller that writes several versions in a row.
    """
    seq = next_seq(spark, root) if seq is None else seq
    path = f"{root}/runs/{seq:06d}-{label}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record(spark, root, [(label, path, seq, None)])
    return spark.read.schema(df.schema).parquet(path)


def write_days(spark: SparkSession, df: DataFrame, root: str, dates: list[str]) -> None:
    """Write new versions of the table at ``root`` for several days at once: the rows of each ``snapshot_date``."""
    seq = next_seq(spark, root)
    path = f"{root}/runs/{seq:06d}-{dates[0]}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy("snapshot_date").parquet(path)
    record(spark, root, [(date, f"{path}/snapshot_date={date}", seq + i, None) for i, date in enumerate(dates)])


def record(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Append manifest rows (label, path, seq, base_path) in one small file."""
    (spark.createDataFrame(entries, "label string, path string, seq long, base_path string")
     .select("label", "path", F.current_timestamp().alias("written_at"), "seq", "base_path")
     .coalesce(1).write.mode("append").parquet(f"{root}/manifest"))


def _write_parts(parts: DataFrame, root: str) -> str:
    """Write versions to a folder of this attempt's own."""
    path = f"{root}/parts/attempt=a{uuid.uuid4().hex[:12]}"
    parts.write.partitionBy("is_current").parquet(path)
    return path


def _versions(spark: SparkSession, root: str, schema: T.StructType, kept: list, closed: bool = True) -> DataFrame:
    """The versions as of the last run of ``kept``, the open ones only unless ``closed``. Reads the folders of these runs."""
    last = kept[-1]
    fields = [*schema.fields, T.StructField("since", T.LongType()), T.StructField("until", T.LongType()),
              T.StructField("attempt", T.StringType())]
    paths = sorted({row["path"] for row in kept}) if closed else [last["path"]]
    parts = spark.read.schema(T.StructType(fields)).option("basePath", f"{root}/parts").parquet(*paths)
    is_open = ((F.col("attempt") == last["path"].rpartition("attempt=")[2]) & (F.col("since") <= last["seq"])
               & (F.col("until").isNull() | (F.col("until") > last["seq"])))
    wanted = is_open | F.col("until").isin([row["seq"] for row in kept]) if closed else is_open
    return parts.filter(wanted).withColumns({
        "effective_to": F.when(~is_open, F.col("effective_to")), "is_current": is_open}).select(*schema.fieldNames())


def open_for_merge(spark: SparkSession, root: str, schema: T.StructType, base: str | None = None,
                   before: str | None = None, upto: int | None = None):
    """What the next merge needs: ``(open versions, next sequence number, base table)``.

    With ``before`` the merge continues the last run of an earlier label, so that a day can be run again. Before
    the first run the open versions come from ``base`` (a full history table), if given.
    """
    kept, seq = recorded(spark, root, before, upto), next_seq(spark, root)
    if kept:
        return _versions(spark, root, schema, kept, closed=False), seq, kept[-1]["base_path"]
    if base is None:
        return spark.createDataFrame([], schema), seq, None
    return read_or_empty(spark, base, schema).filter(F.col("is_current")), seq, base


def read_open(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The open versions as of the newest recorded run."""
    return open_for_merge(spark, root, schema)[0]


def read_history(spark: SparkSession, root: str, schema: T.StructType, base: str | None = None,
                 as_of: str | None = None, upto: int | None = None) -> DataFrame:
    """The whole history as of the newest recorded run, or of the last one up to the label ``as_of``.

    Before the first run it is ``base`` (a full history table), if given.
    """
    kept = [row for row in recorded(spark, root, upto=upto) if as_of is None or row["label"] <= as_of]
    if not kept:
        return spark.createDataFrame([], schema) if base is None else read_or_empty(spark, base, schema)
    out = _versions(spark, root, schema, kept)
    if kept[-1]["base_path"]:
        out = out.unionByName(read_or_empty(spark, kept[-1]["base_path"], schema).filter(~F.col("is_current")))
    return out


def write_history(spark: SparkSession, root: str, label: str, merged: DataFrame, schema: T.StructType, *,
                  base: str | None = None, seq: int | None = None) -> DataFrame:
    """Record one history run from the output of a merge of the open versions.

    ``merged`` holds the open versions after the merge and the versions the merge
    closed. Readers skip the folders of attempts that were never recorded.
    Returns the whole history as of this run.
    """
    parts = merged.select(*schema.fieldNames(), F.lit(0).alias("since_day"), F.when(~F.col("is_current"), 0).alias("until_day"))
    return write_history_days(spark, root, parts, schema, [label], first_seq=next_seq(spark, root) if seq is None else seq,
                              base=base)


def write_history_days(spark: SparkSession, root: str, parts: DataFrame, schema: T.StructType, labels: list,
                       *, first_seq: int, base: str | None = None) -> DataFrame:
    """Record several consecutive history runs written by one job.

    ``parts`` holds each version once, with the day (0 = the first label) from which it is open in these runs
    and the one that closed it (``since_day``, ``until_day``), as :func:`estately.operators.history.replay_parts`
    returns them. Returns the whole history as of the last run.
    """
    path = _write_parts(parts.select(*schema.fieldNames(), *[
        (F.lit(first_seq) + F.col(f"{name}_day")).cast("long").alias(name) for name in ("since", "until")]), root)
    record(spark, root, [(label, path, first_seq + i, base) for i, label in enumerate(labels)])
    return read_history(spark, root, schema, base)
