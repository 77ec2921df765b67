"""History replay against a plain-Python simulation of consecutive daily merges."""

import datetime as dt

import duckdb
import pandas as pd

from estately.plans import history
from estately.sources import history_store as store
from tests.frames import assert_same_rows

UTC = dt.timezone.utc


def _simulate(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW apartment_listings AS SELECT * FROM read_parquet('{data_dir}/apartment_listings.parquet')")
    clean = con.execute(history.CLEAN_APARTMENTS_SQL + " SELECT snapshot_date, slug, sqm_price FROM clean").fetchall()
    dates = sorted({r[0] for r in con.execute("SELECT DISTINCT snapshot_date FROM apartment_listings").fetchall()})
    kept = con.execute(f"SELECT slug, sqm_price, sqm_price_change, effective_from, effective_to, is_current "
                       f"FROM read_parquet('{data_dir}/apartment_price_history.parquet')").fetchall()
    closed = [list(r) for r in kept if not r[5]]
    open_v = {r[0]: list(r) for r in kept if r[5]}
    by_day = {}
    for d, slug, v in clean:
        by_day.setdefault(d, {})[slug] = v
    for d in dates:
        t = dt.datetime(d.year, d.month, d.day, tzinfo=UTC)
        snap = by_day.get(d, {})
        new_open = {}
        for slug, o in open_v.items():
            if slug in snap and o[1] is not None and o[1] == snap[slug]:
                new_open[slug] = o
            else:
                closed.append([o[0], o[1], o[2], o[3], t, False])
        for slug, v in snap.items():
            if slug in new_open:
                continue
            o = open_v.get(slug)
            change = 0.0
            if o is not None and o[1] not in (None, 0):
                change = (v - o[1]) / o[1] * 100
            new_open[slug] = [slug, v, change, t, None, True]
        open_v = new_open
    rows = closed + list(open_v.values())
    return pd.DataFrame(rows, columns=["slug", "sqm_price", "sqm_price_change", "effective_from",
                                       "effective_to", "is_current"])


def test_replay_matches_daily_merges(spark, data_dir, tmp_path):
    got = history.history_replay(spark, data_dir, root=str(tmp_path / "replay"))
    assert_same_rows(got, _simulate(data_dir))


def test_replay_resumes_after_a_stop(spark, data_dir, tmp_path):
    root = str(tmp_path / "replay")
    history.history_replay(spark, data_dir, root=root, until="2026-03-04")
    assert [r.label for r in store.runs(spark, root).orderBy("seq").collect()] == \
        ["2026-03-02", "2026-03-03", "2026-03-04"]
    got = history.history_replay(spark, data_dir, root=root)
    labels = [r.label for r in store.runs(spark, root).collect()]
    assert len(labels) == len(set(labels)) == 14
    assert_same_rows(got, _simulate(data_dir))


def test_replay_after_all_dates_changes_nothing(spark, data_dir, tmp_path):
    root = str(tmp_path / "replay")
    first = sorted(map(tuple, history.history_replay(spark, data_dir, root=root).collect()), key=str)
    again = sorted(map(tuple, history.history_replay(spark, data_dir, root=root).collect()), key=str)
    assert first == again
    assert store.runs(spark, root).count() == 14
