"""Price drivers against least squares over the whole design matrix; time on the market against SQL and by hand."""

import datetime as dt

import numpy as np
import pytest

from estately.plans import drivers, history
from tests.frames import assert_same_rows, duckdb_result


def test_fits_equal_least_squares_over_all_rows(spark, data_dir):
    rows = duckdb_result(data_dir, history.CLEAN_APARTMENTS_SQL.replace(
        "SELECT snapshot_date, slug, price / area AS sqm_price FROM valid", "SELECT *, price / area AS sqm_price FROM valid") + """
        SELECT c.slug, c.snapshot_date, c.sqm_price, c.area, r.serie, r.district, r.micro_district, r.condition, r.year,
               coalesce(r.ceiling_height.double, r.ceiling_height.int, 3) AS ceiling_height,
               coalesce(r.toilet, CASE WHEN trunc(c.area) > 140 THEN 3 WHEN trunc(c.area) > 75 THEN 2 ELSE 1 END) AS toilet
        FROM clean c JOIN apartment_listings r ON r.slug = c.slug AND r.snapshot_date = c.snapshot_date
             AND coalesce(r.square.double, r.square.int) = c.area
        QUALIFY row_number() OVER (PARTITION BY c.slug ORDER BY c.snapshot_date DESC, r.fetched_at DESC) = 1""")
    y = rows["sqm_price"].to_numpy()

    def r2(without=None):
        columns = [np.ones(len(rows))]
        for name in drivers.VALUE_FEATURES:
            values = rows[name].astype("float").fillna(-1)
            columns += [] if name == without else [(values == v).to_numpy(float) for v in values.unique()]
        if without != "year":
            columns += [rows["year"].astype("float").fillna(0).to_numpy() / 1000, rows["year"].isna().to_numpy(float)]
        if without != "ceiling_height":
            columns.append(rows["ceiling_height"].to_numpy(float))
        x = np.column_stack(columns)
        left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        return 1 - (left ** 2).sum() / ((y - y.mean()) ** 2).sum()

    got = {r.feature: r for r in drivers.price_drivers(spark, data_dir).collect()}
    assert set(got) == {*drivers.VALUE_FEATURES, *drivers.NUMBER_FEATURES}
    for name, row in got.items():
        assert row.r2_all == pytest.approx(r2(), abs=1e-6) and row.r2_without == pytest.approx(r2(name), abs=1e-6)


def test_time_on_market_equals_sql(spark, data_dir):
    assert_same_rows(drivers.time_on_market_curve(spark, data_dir), duckdb_result(data_dir, drivers.TIME_ON_MARKET_CURVE_SQL))


def test_time_on_market_by_hand(spark, tmp_path):
    """Made-up listings: a was there from the start, b leaves after two days, c returns, d is new on the last day."""
    seen = {"a": [2, 3], "b": [3, 4], "c": [3, 6], "d": [6], None: [4, 5]}
    rows = [(dt.date(2026, 3, day), slug, 1) for slug, days in seen.items() for day in days]
    spark.createDataFrame(rows, "snapshot_date date, slug string, district int").write.parquet(f"{tmp_path}/apartment_listings.parquet")
    got = sorted(map(tuple, drivers.time_on_market_curve(spark, str(tmp_path)).collect()))
    assert got == [(1, 1, 2, 0, 1.0), (1, 2, 2, 1, 0.5), (1, 3, 1, 0, 0.5)]
