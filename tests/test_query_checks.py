"""Checks for queries whose output has no single exact form: tolerance bounds,
round trips, brute-force equivalents and invariants."""

import json
import math

import duckdb
import pytest

from estately.operators import corrections as C
from estately.plans import corrections, history
from estately.plans.presets import APARTMENTS
from estately.sources.tables import read_table


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("apartment_listings", "plot_listings", "apartment_price_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_table_preview_is_a_sub_bag(spark, data_dir):
    preview = history.table_preview(spark, data_dir).collect()
    table = read_table(spark, data_dir, "apartment_price_history").collect()
    assert len(preview) == min(100, len(table))
    from collections import Counter
    have = Counter(tuple(r) for r in table)
    for row, n in Counter(tuple(r) for r in preview).items():
        assert n <= have[row]


def test_prompts_on_real_rows(spark, data_dir):
    out = corrections.prompt_build(spark, data_dir).collect()
    cands = {r.slug: r for r in corrections.correction_candidates(spark, data_dir).collect()}
    assert {r.slug for r in out} == set(cands)
    for r in out:
        c = cands[r.slug]
        assert r.excerpt == c.description[:3000]
        assert r.excerpt in r.prompt and "m2" in r.prompt
        for value in (c.square, c.price_usd, c.sqm_price):
            if value is not None:
                text = ("%.10f" % value).rstrip("0").rstrip(".")
                assert text in r.prompt


def test_model_extract_one_reply_per_budgeted_candidate(spark, data_dir):
    replies = corrections.model_extract(spark, data_dir).collect()
    budget = corrections.correction_call_budget(spark, data_dir).collect()
    assert sorted(r.slug for r in replies) == sorted(r.slug for r in budget)
    for r in replies:
        assert r.status == "ok" and r.kind == "apartment"
        assert "actual_square_m2" in json.loads(r.reply)


def test_rules_agree_with_offline_reader(spark, data_dir):
    valid = corrections._valid(spark, data_dir)
    facts = C.documented_facts(C.build_prompt(valid, APARTMENTS), APARTMENTS).select(
        "slug", "prompt", "documented_area", "documented_price").collect()
    client = C.documented_reply_client("m2")
    for r in facts:
        reply = json.loads(client(r.prompt))
        assert reply["actual_square_m2"] == pytest.approx(r.documented_area) if r.documented_area else \
            reply["actual_square_m2"] is None, r.slug
