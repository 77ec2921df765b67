"""One copy per listing and day, checked against a plain-Python pick on generated rows.

Rows are made up for the test: NULL slugs, unparseable edit times, exact and
conflicting copies all occur.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estately.operators.normalize import valid_listings
from estately.plans.presets import APARTMENTS
from estately.sources.tables import APARTMENT_LISTINGS

DAY = dt.date(2026, 3, 2)
EDITS = [None, "2026-03-01 10:00:00", "2026-03-01 12:00:00", "01.03.2026 11:00", "yesterday"]


def _edit_key(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%d.%m.%Y %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except (TypeError, ValueError):
            continue
    return None


row = st.tuples(
    st.sampled_from(["a", "b", "c", None]),                  # slug
    st.sampled_from(EDITS),                                   # seller edit time
    st.sampled_from([None, 40000, 50000]),                    # USD price (int branch)
    st.sampled_from([None, 0.0, 1000.0, 1200.0]),            # site unit price
    st.sampled_from([None, 0, 40]),                           # area (int branch)
    st.sampled_from([None, 1103, 1200]),                      # micro-district
)


def _raw(spark, rows):
    data = []
    for slug, edit, price, unit, area, micro in rows:
        prices = [{"price": {"int": 1, "long": None, "double": None}, "m2_price": 1.0},
                  {"price": {"int": price, "long": None, "double": None}, "m2_price": unit}]
        data.append((DAY, dt.datetime(2026, 3, 2, 1), slug, 1, 1, [4], 1, micro, 74.5, 42.8, prices,
                     {"int": area, "double": None}, None, None, None, 2, None, None, None, None, None, "x", edit))
    return spark.createDataFrame(data, APARTMENT_LISTINGS)


def _brute(rows):
    best = {}
    for r in rows:
        slug, edit, price, unit, area, micro = r
        if slug is None:
            continue
        ts = _edit_key(edit)
        key = (ts is None, -(ts.timestamp() if ts else 0), price is None, price or 0,
               micro is None, micro or 0, unit is None, unit or 0, area is None, area or 0)
        if slug not in best or key < best[slug][0]:
            best[slug] = (key, r)
    out = {}
    for slug, (_, r) in best.items():
        _, _, price, unit, area, micro = r
        if unit and unit > 0 and area and area > 0 and micro is not None:
            out[slug] = (float(price) if price is not None else None, unit, float(area), micro)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=12))
def test_valid_listings_match_brute_force(spark, rows):
    got = {r.slug: (r.price_usd, r.sqm_price, r.square, r.micro_district)
           for r in valid_listings(_raw(spark, rows), APARTMENTS).collect()}
    assert got == _brute(rows)
