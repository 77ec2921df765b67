"""Raw-feed queries against a plain-Python reading of the same pages."""

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from estately.functions.json import array_texts


def _pages(data_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT page_id, file_name, kind, page, fetched_at, http_status, body "
                       f"FROM read_parquet('{data_dir}/feed_pages.parquet')").fetchall()


def _strict(body):
    try:
        return True, json.loads(body)
    except (TypeError, ValueError):
        return False, None


def _reason(status, body):
    if status != 200:
        return "status"
    if body is None or body.strip() == "":
        return "missing"
    ok, v = _strict(body.strip())
    if not ok:
        return "not_json"
    if not isinstance(v, list):
        return "not_array"
    return None


def _listings(v):
    out = []
    for e in v:
        if isinstance(e, dict) and isinstance(e.get("list"), list):
            out.extend(e["list"])
        else:
            out.append(e)
    return out


def _file_date(name):
    m = re.search(r"(\d{8})\.json$", name)
    return dt.datetime.strptime(m.group(1), "%d%m%Y").date()


@pytest.fixture(scope="module")
def pages(data_dir):
    return _pages(data_dir)


def _json_type(v, raw_is_int):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "integer" if raw_is_int else "float"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _number(v):
    return v if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _edit_time(text):
    for form in ("%Y-%m-%d %H:%M:%S", "%d.%m.%Y %H:%M"):
        try:
            return dt.datetime.strptime(text or "", form)
        except ValueError:
            continue
    return dt.datetime.min


def test_array_texts_take_exactly_one_json_array(spark):
    good = ["[]", " [1, {\"a\": [2]}]\n", "\u00a0[null]\u3000"]
    bad = ["[1]]", "[1]}", "[1], [2]", "[1] x", "{}", "{\"a\": [1]}", "3", "", "[1", "['a']", "[NaN]", "[1]], [[2]", None]
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string")
    found = rows.select("text", array_texts(F.col("text")).alias("texts")).collect()
    assert [r.text for r in found if r.texts is not None] == good
