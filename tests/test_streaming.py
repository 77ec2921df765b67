"""The incremental fold: late rows rejected, each date merged once, restarts idempotent."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from estately.plans.history import APARTMENTS_HISTORY_BACKFILL_SQL
from estately.plans.incremental import incremental_snapshots
from tests.frames import assert_same_rows

# Rows that arrive before the first row of any later snapshot date are accepted.
ACCEPTED_SQL = """
SELECT a.* FROM read_parquet('{src}') a
WHERE a.fetched_at < coalesce((SELECT min(b.fetched_at) FROM read_parquet('{src}') b
                               WHERE b.snapshot_date > a.snapshot_date), TIMESTAMPTZ '9999-12-31 00:00:00+00')
"""


def _expected(src):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW apartment_listings AS {ACCEPTED_SQL.format(src=src)}")
    return con.execute(APARTMENTS_HISTORY_BACKFILL_SQL).df()


def test_fold_matches_daily_runs_over_accepted_rows(spark, data_dir, tmp_path):
    root = str(tmp_path / "fold")
    got = incremental_snapshots(spark, data_dir, root=root)
    assert_same_rows(got, _expected(f"{data_dir}/apartment_listings.parquet"))
    rejected = spark.read.parquet(f"{root}/rejected")
    assert rejected.filter(F.col("snapshot_date") == F.lit("2026-03-11").cast("date")).count() > 0


def test_restart_merges_nothing_twice(spark, data_dir, tmp_path):
    root = str(tmp_path / "fold")
    first = incremental_snapshots(spark, data_dir, root=root)
    n_versions = first.count()
    from estately.sources.history_store import runs
    n_runs = runs(spark, f"{root}/history").count()
    again = incremental_snapshots(spark, data_dir, root=root)
    assert again.count() == n_versions
    assert runs(spark, f"{root}/history").count() == n_runs


def test_new_files_continue_the_fold(spark, data_dir, tmp_path):
    """Land the table as two files (early and late days); folding after each landing
    gives the same history as folding everything at once."""
    src = tmp_path / "landing"
    src.mkdir()
    table = spark.read.parquet(f"{data_dir}/apartment_listings.parquet")
    cut = "2026-03-08"
    early = table.filter(F.col("fetched_at") < F.lit(cut).cast("timestamp"))
    late = table.filter(F.col("fetched_at") >= F.lit(cut).cast("timestamp"))
    early.coalesce(1).write.parquet(str(tmp_path / "part1"))
    late.coalesce(1).write.parquet(str(tmp_path / "part2"))
    f1 = [f for f in os.listdir(tmp_path / "part1") if f.endswith(".parquet")][0]
    f2 = [f for f in os.listdir(tmp_path / "part2") if f.endswith(".parquet")][0]
    shutil.copy(tmp_path / "part1" / f1, src / "apartment_listings-1.parquet")
    root = str(tmp_path / "fold")
    incremental_snapshots(spark, str(src), root=root, final=False)
    shutil.copy(tmp_path / "part2" / f2, src / "apartment_listings-2.parquet")
    got = incremental_snapshots(spark, str(src), root=root)
    assert_same_rows(got, _expected(f"{data_dir}/apartment_listings.parquet"))
    assert pytest is not None


def test_rejected_row_report(spark, data_dir, tmp_path):
    """The late-row report counts exactly the rows that arrived after their date closed."""
    from estately.plans.incremental import rejected_rows
    root = str(tmp_path / "fold")
    incremental_snapshots(spark, data_dir, root=root)
    got = {r.snapshot_date: r.n_rejected for r in rejected_rows(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    src = f"{data_dir}/apartment_listings.parquet"
    total = con.execute(f"SELECT snapshot_date, count(*) FROM read_parquet('{src}') "
                        f"WHERE snapshot_date IS NOT NULL GROUP BY 1").fetchall()
    kept = dict(con.execute(f"SELECT snapshot_date, count(*) FROM ({ACCEPTED_SQL.format(src=src)}) GROUP BY 1").fetchall())
    want = {d: n - kept.get(d, 0) for d, n in total if n - kept.get(d, 0) > 0}
    assert got == want
