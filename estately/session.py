"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job here benefits from. AQE re-plans joins from runtime sizes
#: (a small side found after its stage ran is broadcast, skewed partitions are split),
#: and timestamps are handled in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "estately", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Jobs write their
    tables beneath it, so every executor can read them back after a failure.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session: this machine's temporary folder is the shared one.
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="estately-"))
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def checkpointed(df):
    """``df`` computed once and saved to the shared folder, with its lineage cut.

    Used where several steps read the same rows, or where their partitioning must stay
    fixed; a lost executor then rereads the saved rows instead of recomputing them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def output_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder under the shared folder where job ``name`` keeps its tables for ``data_dir``."""
    return f"{shared_dir(spark)}/{name}/{input_tag(data_dir)}"


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return "/".join([shared_dir(spark), *parts, uuid.uuid4().hex[:12]])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's shared folder, or ``fallback`` when none is set (tests)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback
