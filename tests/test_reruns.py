"""Jobs repeated, stopped or run on changed input. All rows are made up for the tests."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from estately.functions.json import strict_json
from estately.operators import corrections as C
from estately.plans import corrections, history
from estately.plans.incremental import incremental_snapshots
from estately.plans.presets import APARTMENTS
from estately.sources import history_store as store
from estately.sources.tables import APARTMENT_PRICE_HISTORY


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_with_tombstones_gives_the_same_answer_twice(spark, small_dir):
    first, again = (rows_of(history.price_history_merge_tombstones(spark, small_dir)) for _ in range(2))
    assert first == again and any(r[5] and r[1] is None for r in first)


def test_an_unrecorded_attempt_leaves_no_rows(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    version = [("a", 1.0, 0.0, at, None, True)]
    lost = spark.createDataFrame([*version, ("b", 2.0, 0.0, at, at, False)], APARTMENT_PRICE_HISTORY)
    store._write_parts(lost.withColumn("seq", F.lit(0).cast("long")), str(tmp_path))
    kept = store.write_history(spark, str(tmp_path), "2026-03-02", spark.createDataFrame(version, APARTMENT_PRICE_HISTORY),
                               APARTMENT_PRICE_HISTORY)
    assert [r.slug for r in kept.collect()] == ["a"]


def page(page_id, kind, body, status=200):
    return (page_id, f"{kind}-02032026.json", kind, 1, dt.datetime(2026, 3, 2), status, body)


def test_fold_gives_the_same_history_for_a_file_and_a_folder(spark, small_dir, tmp_path):
    whole = rows_of(incremental_snapshots(spark, small_dir, root=str(tmp_path / "one")))
    table = spark.read.parquet(f"{small_dir}/apartment_listings.parquet")
    table.repartition(5, "slug").write.parquet(str(tmp_path / "data" / "apartment_listings.parquet"))
    assert rows_of(incremental_snapshots(spark, str(tmp_path / "data"), root=str(tmp_path / "two"))) == whole and whole


def test_repeated_keys_are_one_json_value(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    texts = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": 1} {}',)], "t string")
    assert [r.v for r in texts.select(F.to_json(strict_json(F.col("t"))).alias("v")).collect()] == ['{"a":2}', None]


@pytest.mark.parametrize("text, area", [
    ("По документу 31.5 м²", 31.5), ("По документам: 31.5 м²", 31.5), ("по документам — 31.5 м²", 31.5),
    ("Official area: 31.5 m2", 31.5), ("Аянты 31.5 м²", None)])
def test_wordings_of_a_documented_area(spark, text, area):
    df = spark.createDataFrame([("a", text, 40.0, None, None)], "slug string, description string, square double, price_usd double, sqm_price double")
    assert C.documented_facts(df, APARTMENTS).first().documented_area == area
    prompt = C.build_prompt(df, APARTMENTS).first().prompt
    assert "a total price of unknown USD" in prompt
    assert f'"actual_square_m2": {"null" if area is None else area}' in C.documented_reply_client("m2")(prompt)


def test_requests_for_plots_hold_the_whole_text(spark, small_dir):
    found = corrections.model_extract_plots(spark, small_dir, client=len_reply).collect()
    assert len({r.slug for r in found}) == len(found) and all(r.reply == str(len(r.request)) for r in found)


def len_reply(prompt: str) -> str:
    return str(len(prompt))


def test_a_replay_stores_each_version_once_and_reads_any_day(spark, small_dir, tmp_path):
    whole = history.history_replay(spark, small_dir, root=f"{tmp_path}/whole")
    stored = spark.read.parquet(f"{tmp_path}/whole/parts").groupBy("slug", "effective_from", "attempt").count()
    assert stored.where("count > 1").isEmpty() and whole.count() > 0
    until = history.history_replay(spark, small_dir, root=f"{tmp_path}/part", until="2026-03-05")
    kept = f"{small_dir}/apartment_price_history.parquet"
    assert rows_of(until) == rows_of(store.read_history(spark, f"{tmp_path}/whole", APARTMENT_PRICE_HISTORY, kept, "2026-03-05"))
