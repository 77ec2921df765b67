"""Read true area and price from sellers' texts, validate them, and apply them.

Suspicious listings (flagged by :mod:`estately.operators.outliers`) with a non-blank
description become candidates. A bounded number of them, most suspicious first, are
sent to a language model; replies are parsed with Spark's JSON functions, validated
field by field, and joined back as audited overrides of area and price.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.functions.columns import has_text, plain_decimal
from estately.functions.json import is_object, json_string, key_count, member, positive_number, strict_json
from estately.plans.presets import APARTMENTS, PLOTS, ListingPreset

EXCERPT_CHARS = 3000

# Seller-text phrases that state the legally documented area, in the feed's three
# languages (Russian "по документам", English "official area", Kyrgyz "документ боюнча"), and
# the plot phrase "price for N hectares/ares X$" that gives the whole plot's size and
# total price. Group 1 is the number, group 2 the unit (group 3 the price).
NUMBER = r"(\d+(?:[.,]\d+)?)"
AREA_UNIT = r"(м²|м2|кв\.?\s?м|m²|m2|sq\.?\s?m|сот\w*|are?s?\b|гектар\w*|hectares?|га\b|ha\b)"
DOCUMENTED_AREA_PATTERNS = (
    r"(?iU)по\s+документ(?:у|ам)\s*[:–—-]?\s*" + NUMBER + r"\s*" + AREA_UNIT,
    r"(?iU)official\s+area\s*[:–—-]?\s*" + NUMBER + r"\s*" + AREA_UNIT,
    r"(?iU)документ\w*\s+боюнча\s*(?:аянты)?\s*[:–—-]?\s*" + NUMBER + r"\s*" + AREA_UNIT,
)
WHOLE_PLOT_PRICE_PATTERN = (
    r"(?iU)(?:цена\s+за|price\s+for)\s+" + NUMBER + r"\s*(гектар\w*|hectares?|га\b|ha\b|сот\w*|ares?\b)"
    r"[^\d$]{0,20}(\d[\d\s]*\d|\d)\s*\$")

# Conversion of each unit spelling to square metres.
_M2_PREFIXES = ("м²", "м2", "m²", "m2", "кв", "sq")
_HECTARE_PREFIXES = ("гектар", "hectare", "га", "ha")
_ARE_PREFIXES = ("сот", "are", "ar")


def _unit_factor_col(unit, target_label: str):
    """Spark expression: factor turning a number in ``unit`` into the target unit."""
    u = F.lower(unit)
    to_m2 = (F.when(u.rlike(r"^(м²|м2|m²|m2|кв|sq)"), F.lit(1.0))
             .when(u.rlike(r"^(гектар|hectare|га|ha)"), F.lit(10000.0))
             .when(u.rlike(r"^(сот|are|ar)"), F.lit(100.0)))
    return to_m2 if target_label == "m2" else to_m2 / F.lit(100.0)


def _to_number(col):
    return F.regexp_replace(F.regexp_replace(col, r"\s", ""), ",", ".").try_cast("double")


def documented_facts(df: DataFrame, preset: ListingPreset, text_col: str = "description") -> DataFrame:
    """Documented area and whole-plot price read from the text by fixed rules.

    Adds ``documented_area`` (in the preset's unit), ``documented_price`` and
    ``fact_rule``. A figure equal to the listing's own is NULL: the text agrees.
    The first documented-area phrase found wins; unclear texts give NULLs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    area = F.lit(None).cast("double")
    rule = F.lit(None).cast("string")
    for i, pat in reversed(list(enumerate(DOCUMENTED_AREA_PATTERNS))):
        num = _to_number(F.regexp_extract(text, pat, 1))
        unit = F.regexp_extract(text, pat, 2)
        value = num * _unit_factor_col(unit, preset.unit_label)
        area = F.when(value.isNotNull(), value).otherwise(area)
        rule = F.when(value.isNotNull(), F.lit(f"documented_area_{i}")).otherwise(rule)
    plot_num = _to_number(F.regexp_extract(text, WHOLE_PLOT_PRICE_PATTERN, 1))
    plot_unit = F.regexp_extract(text, WHOLE_PLOT_PRICE_PATTERN, 2)
    plot_price = _to_number(F.regexp_extract(text, WHOLE_PLOT_PRICE_PATTERN, 3))
    plot_area = plot_num * _unit_factor_col(plot_unit, preset.unit_label)
    area = F.when(plot_area.isNotNull() & area.isNull(), plot_area).otherwise(area)
    rule = F.when(plot_area.isNotNull() & rule.isNull(), F.lit("whole_plot_price")).otherwise(rule)
    claimed_area = F.col(preset.area_col)
    claimed_price = F.col("price_usd")
    area = F.when(area > 0, area)
    area = F.when(~F.coalesce(F.abs(area - claimed_area) < 1e-9, F.lit(False)), area)
    price = F.when((plot_price > 0) & ~F.coalesce(plot_price == claimed_price, F.lit(False)), plot_price)
    return df.withColumns({
        "documented_area": area,
        "documented_price": price,
        "fact_rule": F.when(area.isNotNull() | price.isNotNull(), rule),
    })


def correction_candidates(flagged: DataFrame, text_col: str = "description") -> DataFrame:
    """Flagged rows whose text holds a non-white-space character."""
    return flagged.filter(F.col("is_anomaly") & has_text(F.col(text_col)))


def call_budget(candidates: DataFrame, max_calls: int | None, value_col: str) -> DataFrame:
    """The candidates that get a model call: hard-range rows first, then the largest
    log distance from the group median (no statistics last), then slug.

    Adds ``call_rank`` from 1. Spark runs the ordered limit as a per-partition top-k
    (``TakeOrderedAndProject``); only ``max_calls`` rows reach the final ranking.
    Without a cap every candidate is ranked by the distributed row numbering.
    """
    ranked = candidates.withColumn(
        "distance", F.abs(F.ln(F.col(value_col)) - F.col("median_log")))
    order = [F.col("hard_range").desc(), F.col("distance").desc_nulls_last(), F.col("slug").asc()]
    if max_calls is None:
        from estately.operators.ranking import global_row_number
        return global_row_number(ranked, order, "call_rank")
    # at most max_calls rows reach this window, so one partition is enough
    chosen = ranked.orderBy(*order).limit(max_calls)
    return chosen.withColumn("call_rank", F.row_number().over(Window.orderBy(*order)))


def build_prompt(df: DataFrame, preset: ListingPreset, text_col: str = "description",
                 excerpt_chars: int | None = EXCERPT_CHARS) -> DataFrame:
    """Add ``excerpt`` (the text's first characters; all of it if None) and the request text ``prompt``."""
    unit = preset.unit_label

    def num(c):
        return F.when(F.col(c).isNull(), F.lit("unknown")).otherwise(plain_decimal(F.col(c)))

    excerpt = F.col(text_col) if excerpt_chars is None else F.substring(F.col(text_col), 1, excerpt_chars)
    prompt = F.concat(
        F.lit(f"Listing type: {preset.kind}.\nThe listing states an area of "), num(preset.area_col),
        F.lit(f" {unit}, a total price of "), num("price_usd"),
        F.lit(" USD and a unit price of "), num(preset.unit_price_col),
        F.lit(f" USD per {unit}; this unit price looks implausible for comparable listings.\n"
              "Seller's text:\n<<<\n"), F.coalesce(excerpt, F.lit("")), F.lit(
            "\n>>>\nReport the area recorded in the ownership documents and the total asking "
            "price only where the text states them and they differ from the figures above. "
            "Prefer the documented area over any larger actual or usable area. Read 'price for "
            "N hectares' or 'price for N ares' as the size and price of the whole plot. Convert "
            f"areas to {unit} (1 hectare = 100 ares, 1 are = 100 m2). When the text agrees or is "
            "unclear, answer null.\nAnswer with one JSON object and nothing else: "
            f"{{\"{preset.reply_area_field}\": number or null, \"actual_price_usd\": number or null, "
            "\"confidence\": \"high\" | \"medium\" | \"low\", \"reason\": \"one short sentence\"}"),
    )
    return df.withColumns({"excerpt": excerpt, "prompt": prompt})


REPLY_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("call_rank", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reply", T.StringType()),
])


def _caller(client: Callable[[str], str], kind: str):
    def call_batches(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                started = pd.Timestamp(_dt.datetime.now(_dt.timezone.utc))
                try:
                    reply, status = client(row.prompt), "ok"
                except TimeoutError:
                    reply, status = None, "timeout"
                except Exception:
                    reply, status = None, "error"
                out.append((row.slug, kind, row.snapshot_date, row.call_rank, started, status, reply))
            yield pd.DataFrame(out, columns=REPLY_SCHEMA.fieldNames())
    return call_batches


def request_replies(budgeted: DataFrame, preset: ListingPreset, client: Callable[[str], str],
                    concurrency: int = 8) -> DataFrame:
    """One model call per budgeted candidate, spread over ``concurrency`` tasks.

    ``client`` takes the prompt and returns the reply text; it must be importable on
    executors. A failed call yields status 'error' (or 'timeout') for that row only.
    Persist the result before use: Spark may re-run a stage.
    """
    rows = budgeted.select("slug", "snapshot_date", "call_rank", "prompt")
    return rows.repartition(concurrency).mapInPandas(_caller(client, preset.kind), REPLY_SCHEMA)


def documented_reply_client(unit_label: str) -> Callable[[str], str]:
    """An offline stand-in for the model: applies the documented-fact rules to the
    seller's text inside the prompt and answers in the requested JSON form."""
    area_field = f"actual_square_{unit_label}"
    area_res = [re.compile(p.replace("(?iU)", "(?i)")) for p in DOCUMENTED_AREA_PATTERNS]
    plot_re = re.compile(WHOLE_PLOT_PRICE_PATTERN.replace("(?iU)", "(?i)"))
    claim_re = re.compile(r"an area of ([\d.]+) ")
    price_re = re.compile(r"a total price of ([\d.]+) ")

    def factor(unit: str) -> float | None:
        u = unit.lower()
        if u.startswith(_M2_PREFIXES):
            m2 = 1.0
        elif u.startswith(_HECTARE_PREFIXES):
            m2 = 10000.0
        elif u.startswith(_ARE_PREFIXES):
            m2 = 100.0
        else:
            return None
        return m2 if unit_label == "m2" else m2 / 100.0

    def number(text: str) -> float | None:
        try:
            return float(re.sub(r"\s", "", text).replace(",", "."))
        except ValueError:
            return None

    def client(prompt: str) -> str:
        start, end = prompt.find("<<<\n"), prompt.rfind("\n>>>")
        text = prompt[start + 4:end] if start >= 0 and end > start else ""
        claim = claim_re.search(prompt)
        claimed = float(claim.group(1)) if claim else None
        price_claim = price_re.search(prompt)
        claimed_price = float(price_claim.group(1)) if price_claim else None
        area = price = None
        for rx in area_res:
            m = rx.search(text)
            if m and number(m.group(1)) is not None and factor(m.group(2)):
                area = number(m.group(1)) * factor(m.group(2))
                break
        m = plot_re.search(text)
        if m:
            if area is None and number(m.group(1)) is not None and factor(m.group(2)):
                area = number(m.group(1)) * factor(m.group(2))
            p = number(m.group(3))
            if p and p != claimed_price:
                price = p
        if area is not None and claimed is not None and abs(area - claimed) < 1e-9:
            area = None
        found = area is not None or price is not None
        return json.dumps({area_field: area, "actual_price_usd": price,
                           "confidence": "medium" if found else "low",
                           "reason": "Documented figure stated in the text." if found
                           else "No different documented figure is stated."})
    return client


def parse_replies(replies: DataFrame) -> DataFrame:
    """Per reply: ``outcome`` (whole/salvaged/none), ``n_keys`` and the validated
    ``area``, ``price`` and ``confidence`` (NULL unless a positive JSON number or a
    JSON string). The area member depends on the kind of listing.

    Each step is its own projection, so every JSON parse runs once per reply.
    """
    cols = replies.columns
    staged = replies.withColumn("_whole", strict_json(F.col("reply")))
    staged = staged.withColumn("_span", strict_json(F.regexp_extract(F.col("reply"), r"(?s)\{.*\}", 0)))
    whole_ok = is_object(F.col("_whole")) & (key_count(F.col("_whole")) > 0)
    span_ok = is_object(F.col("_span")) & (key_count(F.col("_span")) > 0)
    staged = staged.select(
        *cols,
        F.when(whole_ok, F.col("_whole")).when(span_ok, F.col("_span")).alias("_obj"),
        F.when(whole_ok, F.lit("whole")).when(span_ok, F.lit("salvaged")).otherwise(F.lit("none")).alias("outcome"))
    obj = F.col("_obj")
    area_member = (F.when(F.col("kind") == APARTMENTS.kind, member(obj, APARTMENTS.reply_area_field))
                   .when(F.col("kind") == PLOTS.kind, member(obj, PLOTS.reply_area_field)))
    return staged.select(
        *cols, "outcome",
        key_count(obj).alias("n_keys"),
        positive_number(area_member).alias("area"),
        positive_number(member(obj, "actual_price_usd")).alias("price"),
        json_string(member(obj, "confidence")).alias("confidence"),
    )


def reply_corrections(replies: DataFrame, kind: str | None = None) -> DataFrame:
    """Per (kind, slug): the latest usable reply (status 'ok' and a JSON object),
    latest ``requested_at`` then largest ``request_id``, as validated corrections."""
    parsed = parse_replies(replies if kind is None else replies.filter(F.col("kind") == kind))
    usable = parsed.filter((F.col("status") == "ok") & (F.col("outcome") != "none"))
    w = Window.partitionBy("kind", "slug").orderBy(
        F.col("requested_at").desc_nulls_last(), F.col("request_id").desc_nulls_last())
    return (usable.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1")
            .select("kind", "slug", "area", "price", "confidence"))


def apply_corrections(df: DataFrame, corrections: DataFrame, preset: ListingPreset) -> DataFrame:
    """Override area and price with accepted corrections and recompute the unit price.

    Keeps ``square_original`` (the area, for plots too) and ``price_original``, sets ``square_corrected_by_llm``,
    ``price_corrected_by_llm`` and ``llm_confidence``; the rows stay one per listing.
    """
    a = preset.area_col
    corr = corrections.select(
        "slug", F.col("area").alias("_c_area"), F.col("price").alias("_c_price"),
        F.col("confidence").alias("llm_confidence"))
    j = df.join(corr, "slug", "left")
    return (j.withColumns({
        "square_original": F.col(a),
        "price_original": F.col("price_usd"),
        "square_corrected_by_llm": F.col("_c_area").isNotNull(),
        "price_corrected_by_llm": F.col("_c_price").isNotNull(),
    }).withColumns({
        a: F.coalesce(F.col("_c_area"), F.col(a)),
        "price_usd": F.coalesce(F.col("_c_price"), F.col("price_usd")),
    }).withColumn(preset.unit_price_col, F.try_divide(F.col("price_usd"), F.col(a)))
      .drop("_c_area", "_c_price"))
