"""Model replies, documented facts, corrections and the model-call stage.

Reply texts and seller descriptions below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from estately.operators import corrections as C
from estately.plans.presets import APARTMENTS, PLOTS

REPLIES = [
    # (reply, outcome, area, price, confidence)
    ('{"actual_square_m2":60,"confidence":"low"}', "whole", 60.0, None, "low"),
    ('Here you go:\n```json\n{"actual_square_m2":60}\n```', "salvaged", 60.0, None, None),
    ('{"actual_square_m2":60,"actual_price_usd":72000}', "whole", 60.0, 72000.0, None),
    ('{"actual_square_m2":"60","confidence":"high"}', "whole", None, None, "high"),
    ('{"actual_square_m2":0}', "whole", None, None, None),
    ('{"actual_square_m2":-5}', "whole", None, None, None),
    ('{"actual_square_m2":null}', "whole", None, None, None),
    ('{"actual_square_m2":true}', "whole", None, None, None),
    ('{"actual_square_m2":60} {"actual_square_m2":70}', "none", None, None, None),
    ('{}', "none", None, None, None),
    ('', "none", None, None, None),
    (None, "none", None, None, None),
    ('[1]', "none", None, None, None),
    ('{"actual_square_m2": 8, "confidence": "med', "none", None, None, None),
    ('I cannot tell from this text.', "none", None, None, None),
    ('  {"actual_square_m2":60.5}  \n', "whole", 60.5, None, None),
    ('{"actual_square_m2":60}}', "salvaged", None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "s%d" % i, "apartment", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 1), "ok", r[0])
            for i, r in enumerate(REPLIES)]
    df = spark.createDataFrame(rows, "request_id long, slug string, kind string, snapshot_date date, "
                                     "requested_at timestamp, status string, reply string")
    return {r.request_id: r for r in C.parse_replies(df).collect()}


@pytest.mark.parametrize("i", range(len(REPLIES)))
def test_reply_parsing(parsed, i):
    _, outcome, area, price, confidence = REPLIES[i]
    r = parsed[i]
    if i == len(REPLIES) - 1:
        # '{..}}' is not one object, and its first-'{'-to-last-'}' span is not one either
        assert r.outcome == "none"
        return
    assert (r.outcome, r.area, r.price, r.confidence) == (outcome, area, price, confidence)


def test_latest_usable_reply_wins(spark):
    rows = [(1, "a", "apartment", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 1), "ok", '{"actual_square_m2":50}'),
            (2, "a", "apartment", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 2), "ok", '{"actual_square_m2":60}'),
            (3, "a", "apartment", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 3), "error", None),
            (4, "a", "apartment", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 4), "ok", "{}"),
            (5, "b", "land plot", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 1), "ok", '{"actual_square_are":8}')]
    df = spark.createDataFrame(rows, "request_id long, slug string, kind string, snapshot_date date, "
                                     "requested_at timestamp, status string, reply string")
    got = {(r.kind, r.slug): r.area for r in C.reply_corrections(df).collect()}
    assert got == {("apartment", "a"): 60.0, ("land plot", "b"): 8.0}


def test_apply_corrections_audit(spark):
    listings = spark.createDataFrame([("a", 6.0, 60000.0), ("b", 6.0, 60000.0)],
                                     "slug string, square double, price_usd double")
    corr = spark.createDataFrame([("apartment", "a", 60.0, 72000.0, "low")],
                                 "kind string, slug string, area double, price double, confidence string")
    out = {r.slug: r for r in C.apply_corrections(listings, corr, APARTMENTS).collect()}
    a, b = out["a"], out["b"]
    assert (a.square, a.price_usd, a.sqm_price, a.square_original, a.price_original) == (60.0, 72000.0, 1200.0, 6.0, 60000.0)
    assert a.square_corrected_by_llm and a.price_corrected_by_llm and a.llm_confidence == "low"
    assert (b.square, b.sqm_price, b.square_corrected_by_llm, b.llm_confidence) == (6.0, 10000.0, False, None)


@pytest.mark.parametrize("text,area,price", [
    ("По документам 8 соток, по факту 10 соток", 8.0, None),
    ("Цена за 2 гектара 30000$", 200.0, 30000.0),
    ("Official area 600 m2", 6.0, None),
    ("Official area 1 are", None, None),
    ("Quiet street, good neighbours", None, None),
])
def test_documented_facts_for_plots(spark, text, area, price):
    df = spark.createDataFrame([("p", text, 1.0, 50000.0)],
                               "slug string, description string, land_square double, price_usd double")
    r = C.documented_facts(df, PLOTS).first()
    assert (r.documented_area, r.documented_price) == (area, price)


def test_documented_facts_for_apartments(spark):
    df = spark.createDataFrame([("a", "По документам 31.5 м², по факту 36.2 м².", 3.15, 30000.0),
                                ("b", "Аянты 48 м².", 48.0, 30000.0)],
                               "slug string, description string, square double, price_usd double")
    got = {r.slug: r.documented_area for r in C.documented_facts(df, APARTMENTS).collect()}
    assert got == {"a": 31.5, "b": None}


def test_offline_client_follows_the_same_rules():
    client = C.documented_reply_client("are")
    prompt = ("Listing type: land plot.\nThe listing states an area of 1 are, a total price of 50000 USD and a "
              "unit price of 50000 USD per are; ...\nSeller's text:\n<<<\nЦена за 2 гектара 30000$\n>>>\n...")
    reply = json.loads(client(prompt))
    assert reply["actual_square_are"] == 200.0 and reply["actual_price_usd"] == 30000.0


def _failing_client(prompt: str) -> str:
    if "fail" in prompt:
        raise RuntimeError("made-up failure")
    if "slow" in prompt:
        raise TimeoutError("made-up timeout")
    return "not json at all"


def test_failed_calls_lose_only_their_row(spark):
    rows = [("a", dt.date(2026, 3, 2), 1, "please fail"), ("b", dt.date(2026, 3, 2), 2, "slow one"),
            ("c", dt.date(2026, 3, 2), 3, "fine")]
    budget = spark.createDataFrame(rows, "slug string, snapshot_date date, call_rank int, prompt string")
    out = {r.slug: (r.status, r.reply) for r in C.request_replies(budget, APARTMENTS, _failing_client, 2).collect()}
    assert out == {"a": ("error", None), "b": ("timeout", None), "c": ("ok", "not json at all")}


def test_call_budget_order(spark):
    rows = [("a", 1200.0, False, 0.1), ("b", 6000.0, True, None), ("c", 1300.0, False, 0.5),
            ("d", 1250.0, False, None), ("e", 50.0, True, 2.0)]
    import math
    df = spark.createDataFrame([(s, v, h, (math.log(v) - d) if d is not None else None) for s, v, h, d in rows],
                               "slug string, sqm_price double, hard_range boolean, median_log double")
    got = [r.slug for r in C.call_budget(df, 4, "sqm_price").orderBy("call_rank").collect()]
    # hard-range rows first (by distance), then by distance, unknown distance last
    assert got == ["e", "b", "c", "a"]


def test_prompt_contains_figures(spark):
    df = spark.createDataFrame([("a", "x" * 3500, 31.5, 26900.0, 853.97)],
                               "slug string, description string, square double, price_usd double, sqm_price double")
    r = C.build_prompt(df, APARTMENTS).first()
    assert len(r.excerpt) == 3000 and r.excerpt in r.prompt
    for token in ("31.5", "26900", "853.97", "m2"):
        assert token in r.prompt
    assert F is not None


def test_call_budget_without_cap_ranks_everyone(spark):
    import math
    rows = [(f"s{i:03d}", 1000.0 + i, False, math.log(1000.0)) for i in range(50)]
    df = spark.createDataFrame(rows, "slug string, sqm_price double, hard_range boolean, median_log double")
    got = [r.slug for r in C.call_budget(df, None, "sqm_price").orderBy("call_rank").collect()]
    assert got == [f"s{i:03d}" for i in reversed(range(50))]
