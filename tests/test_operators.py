"""Hand-derived boundary cases for the cleaning, outlier, imputation and band operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.functions.columns import has_text, plain_decimal, plot_purpose, source_timestamp
from estately.operators.normalize import latest_copy, price_band
from estately.operators.outliers import flag_anomalies, group_log_stats
from estately.plans.presets import APARTMENTS, PLOTS


def _flags(spark, values, district=1):
    rows = [(f"s{i}", district, 1, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "slug string, district int, rooms int, v double")
    out = flag_anomalies(df, value_col="v", group_cols=["district", "rooms"], hard_low=100, hard_high=5000)
    return {r.v: r.is_anomaly for r in out.collect()}


BASE = [1000, 1010, 1020, 1030, 1040, 1050, 1060]


def test_group_outlier_flagged(spark):
    flags = _flags(spark, BASE + [2400])
    assert [v for v, f in flags.items() if f] == [2400]


def test_small_group_uses_hard_range_only(spark):
    assert not any(_flags(spark, BASE[1:] + [2400]).values())


def test_null_group_key_gets_no_statistics(spark):
    assert not any(_flags(spark, BASE + [2400], district=None).values())


def test_low_side_is_not_a_group_outlier(spark):
    assert not any(_flags(spark, BASE + [400]).values())


def test_zero_mad_disables_group_rule(spark):
    rows = [(f"s{i}", 1, 1, 1000.0) for i in range(7)] + [("x", 1, 1, 2400.0)]
    df = spark.createDataFrame(rows, "slug string, district int, rooms int, v double")
    out = flag_anomalies(df, value_col="v", group_cols=["district", "rooms"], hard_low=100, hard_high=5000)
    assert not any(r.is_anomaly for r in out.collect())


def test_hard_range_and_null(spark):
    rows = [("a", 1, 1, 99.0), ("b", 1, 1, 100.0), ("c", 1, 1, 5000.0), ("d", 1, 1, 5001.0),
            ("e", 1, 1, 0.0), ("f", 1, 1, None)]
    df = spark.createDataFrame(rows, "slug string, district int, rooms int, v double")
    out = {r.slug: r.is_anomaly for r in flag_anomalies(
        df, value_col="v", group_cols=["district", "rooms"], hard_low=100, hard_high=5000).collect()}
    assert out == {"a": True, "b": False, "c": False, "d": True, "e": True, "f": None}


def test_lower_median_and_mad(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4)], "g int, v double")
    import math
    row = group_log_stats(df, "v", ["g"]).first()
    assert row.n == 4 and row.median_log == pytest.approx(math.log(2))
    # deviations |ln v - ln 2| = ln2, 0, ln1.5, ln2 -> lower median is ln 1.5
    assert row.mad_log == pytest.approx(math.log(1.5))


def test_apartment_band_is_strict(spark):
    df = spark.createDataFrame([(v,) for v in (300.0, 300.01, 2499.99, 2500.0)], "sqm_price double")
    assert sorted(r.sqm_price for r in price_band(df, APARTMENTS).collect()) == [300.01, 2499.99]


def test_plot_band_exempts_sown(spark):
    rows = [("construction", 3000.0), ("construction", 100000.0), ("construction", 5000.0),
            ("sown", 10.0), ("sown", None)]
    df = spark.createDataFrame(rows, "purpose string, are_price double")
    kept = {(r.purpose, r.are_price) for r in price_band(df, PLOTS).collect()}
    assert kept == {("construction", 5000.0), ("sown", 10.0), ("sown", None)}


@pytest.mark.parametrize("doc,purpose", [
    ([6], "construction"), ([1, 6], "construction"), ([7], "sown"), ([6, 7], None), ([1], None),
    ([], None), ([6, None], None), ([7, None], None), (None, None)])
def test_plot_purpose(spark, doc, purpose):
    df = spark.createDataFrame([(doc,)], T.StructType([T.StructField("d", T.ArrayType(T.IntegerType()))]))
    assert df.select(plot_purpose(F.col("d")).alias("p")).first().p == purpose


@pytest.mark.parametrize("text,expected", [
    (None, False), ("", False), ("  \n\t", False), ("  　", False), ("​", True), ("a", True)])
def test_has_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(has_text(F.col("t")).alias("h")).first().h is expected


def test_plain_decimal(spark):
    df = spark.createDataFrame([(1e7,), (853.97,), (31.5,), (100.0,)], "x double")
    assert [r.s for r in df.select(plain_decimal(F.col("x")).alias("s")).collect()] == \
        ["10000000", "853.97", "31.5", "100"]


def test_source_timestamp_forms(spark):
    df = spark.createDataFrame([("2026-03-04 15:56:58",), ("04.03.2026 15:56",), ("yesterday",), (None,)], "t string")
    got = [r.ts for r in df.select(source_timestamp(F.col("t")).alias("ts")).collect()]
    utc = dt.timezone.utc
    assert got[0].replace(tzinfo=None) == dt.datetime(2026, 3, 4, 9, 56, 58)
    assert got[1].replace(tzinfo=None) == dt.datetime(2026, 3, 4, 9, 56)
    assert got[2] is None and got[3] is None
    assert utc


def test_latest_copy_prefers_latest_edit_then_lowest_price(spark):
    rows = [(dt.date(2026, 3, 2), "a", dt.datetime(2026, 3, 1, 10), 200.0, dt.datetime(2026, 3, 2, 1)),
            (dt.date(2026, 3, 2), "a", dt.datetime(2026, 3, 1, 12), 300.0, dt.datetime(2026, 3, 2, 1)),
            (dt.date(2026, 3, 2), "b", None, 100.0, dt.datetime(2026, 3, 2, 1)),
            (dt.date(2026, 3, 2), "b", None, 50.0, dt.datetime(2026, 3, 2, 1)),
            (dt.date(2026, 3, 2), None, None, 1.0, dt.datetime(2026, 3, 2, 1))]
    df = spark.createDataFrame(rows, "snapshot_date date, slug string, source_updated_at timestamp, "
                                     "price_usd double, fetched_at timestamp")
    got = {r.slug: r.price_usd for r in latest_copy(df).collect()}
    assert got == {"a": 300.0, "b": 50.0}
