"""Generated-input checks: exact quantiles, and reply salvage against
Python's json module. Texts are made up for the test."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estately.operators import corrections as C
from estately.operators.ranking import group_quantile

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.one_of(st.none(), st.integers(0, 6).map(float))),
                min_size=1, max_size=40),
       st.sampled_from([0.5, 0.25, 0.9]))
def test_group_quantile_matches_brute_force(spark, rows, q):
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.x, r.n) for r in group_quantile(df, ["g"], "v", q, "x", "n").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        if vals:
            want[g] = (vals[math.ceil(q * len(vals)) - 1], len(vals))
    assert got == want


OBJECTS = [{"actual_square_m2": 60}, {"actual_square_m2": 60.5, "confidence": "low"}, {}, {"a": [1, {"b": 2}]}]
WRAPS = ["{}", "  {}  ", "```json\n{}\n```", "Here it is: {} thanks", "{}{}", "{} {}", "[{}]", "{}}", "{}]",
         "no json here", ""]


def _python_outcome(text):
    def obj(t):
        try:
            v = json.loads(t)
        except ValueError:
            return None
        return v if isinstance(v, dict) and v else None
    if text is None:
        return "none"
    if obj(text.strip()) is not None:
        return "whole"
    start, end = text.find("{"), text.rfind("}")
    if start >= 0 and end > start and obj(text[start:end + 1]) is not None:
        return "salvaged"
    return "none"


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(WRAPS), st.sampled_from(range(len(OBJECTS))),
                          st.booleans()), min_size=1, max_size=8))
def test_reply_salvage_matches_python_json(spark, specs):
    texts = []
    for wrap, i, truncate in specs:
        body = json.dumps(OBJECTS[i])
        text = wrap.replace("{}", body)
        if truncate and len(text) > 3:
            text = text[:-3]
        texts.append(text)
    rows = [(n, f"s{n}", "apartment", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 1), "ok", t)
            for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id long, slug string, kind string, snapshot_date date, "
                                     "requested_at timestamp, status string, reply string")
    got = {r.request_id: r.outcome for r in C.parse_replies(df).collect()}
    assert got == {n: _python_outcome(t) for n, t in enumerate(texts)}
