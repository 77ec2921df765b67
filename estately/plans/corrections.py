"""The correction stage: who to ask, what to ask, what came back, what it changes."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.functions.columns import has_text
from estately.operators import corrections as C
from estately.operators.normalize import valid_listings
from estately.plans.listings import VALID_APARTMENTS_SQL, VALID_PLOTS_SQL
from estately.plans.outliers import APARTMENT_FLAGS_SQL, flagged_apartments
from estately.plans.presets import APARTMENTS, PLOTS, ListingPreset
from estately.session import checkpointed, new_run_dir
from estately.sources.tables import read_table

DEFAULT_DATE = "2026-03-02"

# Reference SQL (DuckDB) pieces: a non-blank text holds a character outside Unicode
# white space; a reply is parsed whole, else from its first '{' to its last '}'.
NOT_BLANK_SQL = ("regexp_matches(description, '[^\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}"
                 "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')")

PARSED_REPLIES_SQL = """
WITH r0 AS (
  SELECT *, TRY_CAST(regexp_replace(reply, '^\\s+|\\s+$', '', 'g') AS JSON) AS jw,
            TRY_CAST(regexp_extract(reply, '(?s)\\{.*\\}', 0) AS JSON) AS js
  FROM model_replies),
r1 AS (
  SELECT *,
    CASE WHEN json_type(jw) = 'OBJECT' AND len(json_keys(jw)) > 0 THEN 'whole'
         WHEN json_type(js) = 'OBJECT' AND len(json_keys(js)) > 0 THEN 'salvaged'
         ELSE 'none' END AS outcome
  FROM r0),
parsed AS (
  SELECT *,
    CASE outcome WHEN 'whole' THEN jw WHEN 'salvaged' THEN js END AS obj
  FROM r1),
fields AS (
  SELECT *,
    CASE WHEN kind = 'apartment' THEN '$.actual_square_m2' ELSE '$.actual_square_are' END AS area_path
  FROM parsed),
replies AS (
  SELECT request_id, slug, kind, snapshot_date, requested_at, status, outcome,
    CASE WHEN obj IS NOT NULL THEN len(json_keys(obj)) END AS n_keys,
    CASE WHEN json_type(obj, area_path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND (obj ->> area_path)::DOUBLE > 0 THEN (obj ->> area_path)::DOUBLE END AS area,
    CASE WHEN json_type(obj, '$.actual_price_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND (obj ->> '$.actual_price_usd')::DOUBLE > 0 THEN (obj ->> '$.actual_price_usd')::DOUBLE END AS price,
    CASE WHEN json_type(obj, '$.confidence') = 'VARCHAR' THEN obj ->> '$.confidence' END AS confidence
  FROM fields),
corrections AS (
  SELECT kind, slug, area, price, confidence FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, slug ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM replies WHERE status = 'ok' AND outcome <> 'none') WHERE rn = 1)
"""

REPLY_JSON_SALVAGE_SQL = PARSED_REPLIES_SQL + "SELECT request_id, outcome, n_keys FROM replies"

REPLY_CORRECTIONS_SQL = PARSED_REPLIES_SQL + "SELECT * FROM corrections"

REPLY_OUTCOMES_SQL = PARSED_REPLIES_SQL + """
SELECT kind, status, outcome, count(*) AS n_requests, count(area) AS n_area_accepted,
       count(DISTINCT slug) AS n_slugs
FROM replies GROUP BY ALL
"""

CORRECTION_CANDIDATES_SQL = APARTMENT_FLAGS_SQL + f"""
SELECT slug, description, area AS square, price AS price_usd, m2_price AS sqm_price FROM flags
WHERE snapshot_date = DATE '2026-03-02' AND is_anomaly AND {NOT_BLANK_SQL}
"""

CORRECTION_CALL_BUDGET_SQL = APARTMENT_FLAGS_SQL + f"""
, c AS (
  SELECT slug, (m2_price < 100 OR m2_price > 5000) AS hard_range, abs(ln(m2_price) - m) AS distance
  FROM flags WHERE snapshot_date = DATE '2026-03-02' AND is_anomaly AND {NOT_BLANK_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY hard_range DESC, distance DESC NULLS LAST, slug) AS call_rank,
         slug, hard_range, distance FROM c)
WHERE call_rank <= 100
"""

APPLY_CORRECTIONS_SQL = (VALID_APARTMENTS_SQL + ", " + PARSED_REPLIES_SQL.strip()[len("WITH "):] + """
SELECT v.slug, coalesce(c.area, v.area) AS square, coalesce(c.price, v.price) AS price_usd,
       coalesce(c.price, v.price) / coalesce(c.area, v.area) AS sqm_price,
       v.area AS square_original, v.price AS price_original,
       c.area IS NOT NULL AS square_corrected_by_llm, c.price IS NOT NULL AS price_corrected_by_llm,
       c.confidence AS llm_confidence
FROM valid v LEFT JOIN (SELECT * FROM corrections WHERE kind = 'apartment') c USING (slug)
WHERE v.snapshot_date = DATE '2026-03-02'
""")

CORRECTION_METRICS_SQL = (APARTMENT_FLAGS_SQL + ", " + PARSED_REPLIES_SQL.strip()[len("WITH "):] + f"""
, day AS (SELECT * FROM flags WHERE snapshot_date = DATE '2026-03-02'),
per_slug AS (SELECT slug, TRUE AS requested, bool_or(status = 'ok' AND outcome <> 'none') AS returned
             FROM replies WHERE kind = 'apartment' GROUP BY slug)
SELECT count(*) AS n_valid, count(*) FILTER (WHERE is_anomaly) AS n_flagged,
       count(*) FILTER (WHERE is_anomaly AND {NOT_BLANK_SQL}) AS n_candidates,
       count(*) FILTER (WHERE p.requested) AS n_requested,
       count(*) FILTER (WHERE p.returned) AS n_returned,
       count(c.area) AS n_area_corrected, count(c.price) AS n_price_corrected
FROM day d LEFT JOIN per_slug p USING (slug)
     LEFT JOIN (SELECT * FROM corrections WHERE kind = 'apartment') c USING (slug)
""")


_PLOT_FLAGS_SQL = VALID_PLOTS_SQL + """
, g AS (SELECT district, purpose, count(*) AS n, quantile_disc(ln(are_price), 0.5) AS m
        FROM valid WHERE snapshot_date = DATE '2026-03-02' AND district IS NOT NULL GROUP BY ALL),
d AS (SELECT v.district, v.purpose, quantile_disc(abs(ln(v.are_price) - g.m), 0.5) AS mad
      FROM valid v JOIN g USING (district, purpose) WHERE snapshot_date = DATE '2026-03-02' GROUP BY ALL),
flags AS (
  SELECT v.*, g.m, (are_price < 50 OR are_price > 80000
          OR coalesce(g.n >= 8 AND d.mad > 0 AND ln(are_price) > g.m + 3 * d.mad, FALSE)) AS is_anomaly
  FROM valid v LEFT JOIN g USING (district, purpose) LEFT JOIN d USING (district, purpose)
  WHERE snapshot_date = DATE '2026-03-02')
"""

PLOT_CORRECTION_CANDIDATES_SQL = _PLOT_FLAGS_SQL + f"""
SELECT slug, description, area AS land_square, price AS price_usd, are_price FROM flags
WHERE is_anomaly AND {NOT_BLANK_SQL}
"""

PLOT_CORRECTION_CALL_BUDGET_SQL = _PLOT_FLAGS_SQL + f"""
, c AS (
  SELECT slug, (are_price < 50 OR are_price > 80000) AS hard_range, abs(ln(are_price) - m) AS distance
  FROM flags WHERE is_anomaly AND {NOT_BLANK_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY hard_range DESC, distance DESC NULLS LAST, slug) AS call_rank,
         slug, hard_range, distance FROM c)
WHERE call_rank <= 100
"""

PLOT_APPLY_CORRECTIONS_SQL = (VALID_PLOTS_SQL + ", " + PARSED_REPLIES_SQL.strip()[len("WITH "):] + """
SELECT v.slug, v.purpose, coalesce(c.area, v.area) AS land_square, coalesce(c.price, v.price) AS price_usd,
       coalesce(c.price, v.price) / coalesce(c.area, v.area) AS are_price,
       v.area AS square_original, v.price AS price_original,
       c.area IS NOT NULL AS square_corrected_by_llm, c.price IS NOT NULL AS price_corrected_by_llm,
       c.confidence AS llm_confidence
FROM valid v LEFT JOIN (SELECT * FROM corrections WHERE kind = 'land plot') c USING (slug)
WHERE v.snapshot_date = DATE '2026-03-02'
""")


def _valid(spark, data_dir, preset=APARTMENTS, date=DEFAULT_DATE):
    return valid_listings(read_table(spark, data_dir, preset.table), preset, date)


def _candidates(spark, data_dir, date, keep_stats=False):
    return C.correction_candidates(flagged_apartments(spark, data_dir, date, keep_stats=keep_stats))


def correction_candidates(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One date's flagged apartments whose description is worth sending for correction."""
    return _candidates(spark, data_dir, date).select("slug", "description", "square", "price_usd", "sqm_price")


def correction_call_budget(spark: SparkSession, data_dir: str, date=DEFAULT_DATE, max_calls: int = 100) -> DataFrame:
    """The ``max_calls`` most suspicious candidates, ranked for the model calls."""
    budget = C.call_budget(_candidates(spark, data_dir, date, keep_stats=True), max_calls, "sqm_price")
    return budget.select(F.col("call_rank").cast("int"), "slug", "hard_range", "distance")


def prompt_build(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One model request per candidate: text excerpt and the rendered prompt."""
    return C.build_prompt(_candidates(spark, data_dir, date), APARTMENTS).select("slug", "excerpt", "prompt")


def _preset_candidates(spark, data_dir, date, preset):
    from estately.operators.outliers import flag_anomalies
    flagged = flag_anomalies(_valid(spark, data_dir, preset, date), value_col=preset.unit_price_col,
                             group_cols=preset.peer_group, hard_low=preset.hard_low, hard_high=preset.hard_high,
                             min_group_size=preset.min_group_size, mad_k=preset.mad_k, keep_stats=True)
    return C.correction_candidates(flagged)


def candidates_beyond_budget(spark: SparkSession, data_dir: str, preset: ListingPreset, date=DEFAULT_DATE) -> int:
    """How many of one date's candidates the preset's call budget leaves without a model call."""
    return max(0, _preset_candidates(spark, data_dir, date, preset).count() - preset.max_calls)


def model_extract(spark: SparkSession, data_dir: str, date=DEFAULT_DATE, max_calls: int = 100,
                  client: Callable[[str], str] | None = None, preset: ListingPreset = APARTMENTS) -> DataFrame:
    """Ask the model once per budgeted candidate and keep its replies.

    ``client`` maps a prompt to the reply text; by default an offline reader that
    applies the documented-fact rules. Replies are written to the shared folder before
    they are returned, so a re-run stage never calls the model twice for them.
    """
    candidates = _preset_candidates(spark, data_dir, date, preset)
    budget = C.call_budget(candidates, max_calls, preset.unit_price_col)
    prompts = C.build_prompt(budget, preset, excerpt_chars=None)
    replies = C.request_replies(prompts, preset, client or C.documented_reply_client(preset.unit_label))
    path = new_run_dir(spark, "model_replies")
    replies.write.parquet(path)
    return spark.read.schema(C.REPLY_SCHEMA).parquet(path)


def model_extract_plots(spark: SparkSession, data_dir: str, date=DEFAULT_DATE,
                        client: Callable[[str], str] | None = None) -> DataFrame:
    """Ask the model once for every suspicious plot with a description; each plot with its request and reply.

    There is no call budget, and the request holds the whole text. A failed call leaves its own reply NULL.
    """
    from estately.operators.outliers import flag_anomalies
    flagged = flag_anomalies(_valid(spark, data_dir, PLOTS, date), value_col=PLOTS.unit_price_col, group_cols=PLOTS.peer_group,
                             hard_low=PLOTS.hard_low, hard_high=PLOTS.hard_high,
                             min_group_size=PLOTS.min_group_size, mad_k=PLOTS.mad_k)
    asked = C.build_prompt(C.correction_candidates(flagged), PLOTS, excerpt_chars=None).withColumn("call_rank", F.lit(1))
    asked = checkpointed(asked.select("slug", "snapshot_date", "call_rank", "land_square", "price_usd", "are_price", "prompt"))
    replies = checkpointed(C.request_replies(asked, PLOTS, client or C.documented_reply_client(PLOTS.unit_label)))
    return (asked.join(replies.select("slug", "reply"), "slug", "left")
            .select("slug", "land_square", "price_usd", "are_price", F.col("prompt").alias("request"), "reply"))


def documented_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented area and whole-plot price read by rules from every valid listing's text.

    Covers apartments (m²) and plots (ares) over all snapshot dates, without a model.
    """
    out = []
    for preset in (APARTMENTS, PLOTS):
        v = valid_listings(read_table(spark, data_dir, preset.table), preset)
        facts = C.documented_facts(v, preset)
        out.append(facts.select(
            F.lit(preset.kind).alias("kind"), "snapshot_date", "slug",
            F.col(preset.area_col).alias("claimed_area"), F.col("price_usd").alias("claimed_price"),
            "documented_area", "documented_price", "fact_rule"))
    return out[0].unionByName(out[1])


def reply_json_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model reply: whether a JSON object was found whole, salvaged or not at all."""
    parsed = C.parse_replies(read_table(spark, data_dir, "model_replies"))
    return parsed.select("request_id", "outcome", F.col("n_keys").cast("int"))


def reply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated area, price and confidence per (kind, slug) from the latest usable reply."""
    return C.reply_corrections(read_table(spark, data_dir, "model_replies"))


def reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model requests by kind, status and reply outcome, for monitoring."""
    parsed = C.parse_replies(read_table(spark, data_dir, "model_replies"))
    return parsed.groupBy("kind", "status", "outcome").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("area").alias("n_area_accepted"),
        F.countDistinct("slug").alias("n_slugs"))


def corrected_listings(spark: SparkSession, data_dir: str, preset: ListingPreset, date=DEFAULT_DATE) -> DataFrame:
    """One date's valid listings with accepted reply corrections applied."""
    corr = C.reply_corrections(read_table(spark, data_dir, "model_replies"), kind=preset.kind)
    return C.apply_corrections(_valid(spark, data_dir, preset, date), corr, preset)


def apply_corrections(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One date's valid apartments with reply corrections applied and audited."""
    out = corrected_listings(spark, data_dir, APARTMENTS, date)
    return out.select("slug", "square", "price_usd", "sqm_price", "square_original", "price_original",
                      "square_corrected_by_llm", "price_corrected_by_llm", "llm_confidence")


def correction_metrics(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One row of counts: valid, flagged, candidates, requested, answered, corrected."""
    flags = flagged_apartments(spark, data_dir, date)
    parsed = C.parse_replies(read_table(spark, data_dir, "model_replies").filter(F.col("kind") == APARTMENTS.kind))
    per_slug = parsed.groupBy("slug").agg(
        F.lit(True).alias("requested"),
        F.max((F.col("status") == "ok") & (F.col("outcome") != "none")).alias("returned"))
    latest = C.reply_corrections(read_table(spark, data_dir, "model_replies"), kind=APARTMENTS.kind)
    j = flags.join(per_slug, "slug", "left").join(latest.select("slug", "area", "price"), "slug", "left")
    return j.agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(F.col("is_anomaly")).alias("n_flagged"),
        F.count_if(F.col("is_anomaly") & has_text(F.col("description"))).alias("n_candidates"),
        F.count_if(F.coalesce(F.col("requested"), F.lit(False))).alias("n_requested"),
        F.count_if(F.coalesce(F.col("returned"), F.lit(False))).alias("n_returned"),
        F.count_if(F.col("area").isNotNull()).alias("n_area_corrected"),
        F.count_if(F.col("price").isNotNull()).alias("n_price_corrected"))


def _plot_candidates(spark, data_dir, date):
    from estately.operators.outliers import flag_anomalies
    valid = _valid(spark, data_dir, PLOTS, date)
    flagged = flag_anomalies(valid, value_col="are_price", group_cols=PLOTS.peer_group,
                             hard_low=PLOTS.hard_low, hard_high=PLOTS.hard_high,
                             min_group_size=PLOTS.min_group_size, mad_k=PLOTS.mad_k, keep_stats=True)
    return C.correction_candidates(flagged)


def plot_correction_candidates(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One date's flagged plots whose description is worth sending for correction."""
    return _plot_candidates(spark, data_dir, date).select(
        "slug", "description", "land_square", "price_usd", "are_price")


def plot_correction_call_budget(spark: SparkSession, data_dir: str, date=DEFAULT_DATE,
                                max_calls: int = 100) -> DataFrame:
    """The ``max_calls`` most suspicious plot candidates, ranked for the model calls."""
    budget = C.call_budget(_plot_candidates(spark, data_dir, date), max_calls, "are_price")
    return budget.select(F.col("call_rank").cast("int"), "slug", "hard_range", "distance")


def plot_apply_corrections(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """One date's valid plots with reply corrections (area in ares, price) applied and audited."""
    out = corrected_listings(spark, data_dir, PLOTS, date)
    return out.select("slug", "purpose", "land_square", "price_usd", "are_price", "square_original",
                      "price_original", "square_corrected_by_llm", "price_corrected_by_llm",
                      "llm_confidence")
