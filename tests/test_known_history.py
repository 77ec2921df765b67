"""The history as known at each landing date against histories built from scratch for each of them."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from estately.plans.history import CLEAN_APARTMENTS_SQL
from estately.plans.incremental import price_history_as_known


def history_at(con, landed: dt.date) -> set:
    """The history of all rows landed by a date, merged day by day."""
    con.execute(f"CREATE OR REPLACE VIEW apartment_listings AS SELECT * FROM landed WHERE fetched_at::DATE <= DATE '{landed}'")
    days = [r[0] for r in con.execute("SELECT DISTINCT snapshot_date FROM apartment_listings ORDER BY 1").fetchall()]
    prices: dict = {}
    for day, slug, price in con.execute(CLEAN_APARTMENTS_SQL + " SELECT snapshot_date, slug, sqm_price FROM clean").fetchall():
        prices.setdefault(day, {})[slug] = price
    out, opened = set(), {}
    for day in days:
        today, at = prices.get(day, {}), dt.datetime(day.year, day.month, day.day)
        for slug in [s for s, v in opened.items() if today.get(s) != v[0]]:
            price, change, since = opened.pop(slug)
            out.add((slug, price, round(change, 9), since, at))
            if slug in today:
                opened[slug] = (today[slug], (today[slug] - price) / price * 100, at)
        opened |= {slug: (price, 0.0, at) for slug, price in today.items() if slug not in opened}
    return out | {(slug, price, round(change, 9), since, None) for slug, (price, change, since) in opened.items()}


def expected(data_dir: str) -> set:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW landed AS SELECT * FROM read_parquet('{data_dir}/apartment_listings.parquet')")
    dates = [r[0] for r in con.execute("SELECT DISTINCT fetched_at::DATE FROM landed ORDER BY 1").fetchall()]
    out, since = set(), {}
    for date in dates:
        now = history_at(con, date)
        out |= {(*v, since.pop(v), date) for v in list(since) if v not in now}
        since |= {v: date for v in now if v not in since}
    return out | {(*v, date, None) for v, date in since.items()}


def rows(df) -> list:
    return [(r[0], r[1], round(r[2], 9), *r[3:]) for r in df.collect()]


def test_late_days_take_their_place_and_what_was_known_stays(spark, small_dir, tmp_path):
    want = expected(small_dir)
    got = rows(price_history_as_known(spark, small_dir))
    assert len(got) == len(want) and set(got) == want and any(r[6] for r in got)

    # The same rows in two files, taken in one after the other, by landing time.
    listings = spark.read.parquet(f"{small_dir}/apartment_listings.parquet")
    early, root = F.col("fetched_at") < "2026-03-09", f"{tmp_path}/state"
    listings.where(early).coalesce(1).write.parquet(f"{tmp_path}/in/apartment_listings-1.parquet")
    price_history_as_known(spark, f"{tmp_path}/in", root, final=False)
    listings.where(~early).coalesce(1).write.parquet(f"{tmp_path}/in/apartment_listings-2.parquet")
    assert set(rows(price_history_as_known(spark, f"{tmp_path}/in", root))) == want
    assert set(rows(price_history_as_known(spark, f"{tmp_path}/in", root))) == want
