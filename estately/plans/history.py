"""Price and market-summary histories: daily merge, backfill, replay and checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.functions.columns import utc_midnight
from estately.operators.history import backfill, merge_open_versions, replay_parts, snapshot_calendar
from estately.operators.normalize import clean_listings
from estately.operators.summary import apartment_market_summary, plot_market_summary
from estately.plans.listings import VALID_APARTMENTS_SQL, VALID_PLOTS_SQL
from estately.plans.presets import APARTMENTS, PLOTS, ListingPreset
from estately.session import checkpointed, new_run_dir, output_root
from estately.sources import history_store as store
from estately.sources.tables import APARTMENT_PRICE_HISTORY, SCHEMAS, read_table, register_tables, table_path

DEFAULT_DATE = "2026-03-02"
PREVIEW_ROWS = 100

# Reference SQL (DuckDB): the clean apartment rows of every date with their unit price.
CLEAN_APARTMENTS_SQL = VALID_APARTMENTS_SQL + """
, clean AS (SELECT snapshot_date, slug, price / area AS sqm_price FROM valid
            WHERE price / area > 300 AND price / area < 2500)
"""

_MERGE_SQL = CLEAN_APARTMENTS_SQL + """
, snap AS (SELECT slug, sqm_price FROM clean WHERE snapshot_date = DATE '2026-03-02'),
o AS (SELECT * FROM apartment_price_history WHERE is_current),
j AS (SELECT o.slug AS oslug, o.sqm_price AS old, o.sqm_price_change AS old_change, o.effective_from AS old_from,
             s.slug AS nslug, s.sqm_price AS new
      FROM o FULL JOIN snap s ON o.slug = s.slug)
SELECT slug, sqm_price, sqm_price_change, effective_from, effective_to, is_current
FROM apartment_price_history WHERE NOT is_current
UNION ALL
SELECT oslug, old, old_change, old_from, NULL, TRUE FROM j
WHERE oslug IS NOT NULL AND nslug IS NOT NULL AND old IS NOT DISTINCT FROM new
UNION ALL
SELECT oslug, old, old_change, old_from, TIMESTAMPTZ '2026-03-02 00:00:00+00', FALSE FROM j
WHERE oslug IS NOT NULL AND (nslug IS NULL OR old IS DISTINCT FROM new)
UNION ALL
SELECT nslug, new, CASE WHEN oslug IS NULL THEN 0 ELSE coalesce((new - old) / nullif(old, 0) * 100, 0) END,
       TIMESTAMPTZ '2026-03-02 00:00:00+00', NULL, TRUE FROM j
WHERE nslug IS NOT NULL AND (oslug IS NULL OR old IS DISTINCT FROM new)
"""
PRICE_HISTORY_MERGE_SQL = _MERGE_SQL

PRICE_HISTORY_MERGE_TOMBSTONES_SQL = _MERGE_SQL + """
UNION ALL
SELECT oslug, NULL, 0, TIMESTAMPTZ '2026-03-02 00:00:00+00', NULL, TRUE FROM j
WHERE oslug IS NOT NULL AND nslug IS NULL AND old IS NOT NULL
"""

APARTMENTS_HISTORY_BACKFILL_SQL = CLEAN_APARTMENTS_SQL + """
, cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS idx
          FROM (SELECT DISTINCT snapshot_date FROM apartment_listings)),
r AS (SELECT c.*, cal.idx FROM clean c JOIN cal USING (snapshot_date)),
m AS (SELECT *, lag(idx) OVER w AS pidx, lag(sqm_price) OVER w AS pv FROM r
      WINDOW w AS (PARTITION BY slug ORDER BY idx)),
s AS (SELECT *, (pidx IS NULL OR pidx <> idx - 1 OR sqm_price IS DISTINCT FROM pv) AS st,
             CASE WHEN pidx = idx - 1 AND sqm_price IS DISTINCT FROM pv
                  THEN coalesce((sqm_price - pv) / nullif(pv, 0) * 100, 0) ELSE 0 END AS ch FROM m),
g AS (SELECT *, sum(st::INT) OVER (PARTITION BY slug ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver FROM s),
vers AS (SELECT slug, ver, min(idx) AS fi, max(idx) AS li, arg_min(sqm_price, idx) AS v, arg_min(ch, idx) AS ch
         FROM g GROUP BY slug, ver)
SELECT slug, v AS sqm_price, ch AS sqm_price_change, c1.snapshot_date::TIMESTAMPTZ AS effective_from,
       c2.snapshot_date::TIMESTAMPTZ AS effective_to, c2.snapshot_date IS NULL AS is_current
FROM vers JOIN cal c1 ON c1.idx = fi LEFT JOIN cal c2 ON c2.idx = li + 1
"""

PLOTS_HISTORY_BACKFILL_SQL = VALID_PLOTS_SQL + """
, clean AS (SELECT snapshot_date, slug, price / area AS are_price FROM valid
            WHERE purpose = 'sown' OR (price / area > 3000 AND price / area < 100000)),
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS idx
        FROM (SELECT DISTINCT snapshot_date FROM plot_listings)),
r AS (SELECT c.*, cal.idx FROM clean c JOIN cal USING (snapshot_date)),
m AS (SELECT *, lag(idx) OVER w AS pidx, lag(are_price) OVER w AS pv FROM r
      WINDOW w AS (PARTITION BY slug ORDER BY idx)),
s AS (SELECT *, (pidx IS NULL OR pidx <> idx - 1 OR are_price IS DISTINCT FROM pv) AS st,
             CASE WHEN pidx = idx - 1 AND are_price IS DISTINCT FROM pv
                  THEN coalesce((are_price - pv) / nullif(pv, 0) * 100, 0) ELSE 0 END AS ch FROM m),
g AS (SELECT *, sum(st::INT) OVER (PARTITION BY slug ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver FROM s),
vers AS (SELECT slug, ver, min(idx) AS fi, max(idx) AS li, arg_min(are_price, idx) AS v, arg_min(ch, idx) AS ch
         FROM g GROUP BY slug, ver)
SELECT slug, v AS are_price, ch AS are_price_change, c1.snapshot_date::TIMESTAMPTZ AS effective_from,
       c2.snapshot_date::TIMESTAMPTZ AS effective_to, c2.snapshot_date IS NULL AS is_current
FROM vers JOIN cal c1 ON c1.idx = fi LEFT JOIN cal c2 ON c2.idx = li + 1
"""

CURRENT_PRICES_SQL = """
SELECT slug, sqm_price AS fact_sqm_price, effective_from FROM apartment_price_history WHERE is_current
"""

LISTING_VERSIONS_SQL = """
SELECT * FROM price_predictions WHERE slug = (SELECT min(slug) FROM price_predictions)
"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH h AS (SELECT row_number() OVER () AS id, * FROM apartment_price_history)
SELECT (SELECT count(*) FROM h) AS n_versions,
       (SELECT count(DISTINCT slug) FROM h) AS n_slugs,
       (SELECT count(*) FROM (SELECT slug FROM h WHERE is_current GROUP BY slug HAVING count(*) > 1)) AS n_multi_open,
       (SELECT count(*) FROM h a JOIN h b ON a.slug = b.slug AND a.id < b.id
         AND greatest(a.effective_from, b.effective_from)
             < least(coalesce(a.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                     coalesce(b.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00'))) AS n_overlaps,
       (SELECT count(*) FROM h WHERE is_current <> (effective_to IS NULL)) AS n_flag_mismatch,
       (SELECT count(*) FROM h WHERE effective_to <= effective_from) AS n_empty
"""

TABLE_SHAPE_SQL = """
SELECT 'apartment_listings' AS table_name, count(*) AS n_rows, 23 AS n_columns FROM apartment_listings
UNION ALL SELECT 'plot_listings', count(*), 16 FROM plot_listings
UNION ALL SELECT 'feed_pages', count(*), 7 FROM feed_pages
UNION ALL SELECT 'model_replies', count(*), 7 FROM model_replies
UNION ALL SELECT 'price_predictions', count(*), 6 FROM price_predictions
UNION ALL SELECT 'apartment_price_history', count(*), 6 FROM apartment_price_history
"""


def clean_apartment_prices(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """(snapshot_date, slug, sqm_price) of clean apartments (one date or all)."""
    clean = clean_listings(read_table(spark, data_dir, "apartment_listings"), APARTMENTS, date)
    return clean.select("snapshot_date", "slug", "sqm_price")


def merge_day(spark: SparkSession, open_versions: DataFrame, snapshot: DataFrame, date, *, keys=("slug",),
              fields=("sqm_price",), emit_tombstones: bool = False, allow_empty: bool = False) -> DataFrame:
    """Merge one day's snapshot into the open versions at that day's 00:00 UTC.

    Returns the open versions after the merge plus the versions it closed; an empty
    snapshot is refused unless ``allow_empty`` (it would close every version).
    """
    if not allow_empty and snapshot.isEmpty():
        raise ValueError(f"snapshot of {date} is empty; pass allow_empty=True to close every version")
    as_of = utc_midnight(F.lit(date).cast("date"))
    return merge_open_versions(open_versions, snapshot, keys=keys, fields=fields, as_of=as_of,
                               emit_tombstones=emit_tombstones)


def price_history_merge(spark: SparkSession, data_dir: str, date=DEFAULT_DATE, *, emit_tombstones: bool = False,
                        allow_empty: bool = False, preset: ListingPreset = APARTMENTS) -> DataFrame:
    """Merge one day's clean listings into the kept price history, as a daily run does.

    The kept history is read with its declared schema (a missing table counts as
    empty); the merge reads only its open versions. The new history is written to a folder
    of its own, so every call starts from the kept table as it is then. Returns the whole new history.
    """
    kept, schema = table_path(data_dir, preset.history_table), SCHEMAS[preset.history_table]
    root = new_run_dir(spark, "price_history_merge")
    open_v, seq, base = store.open_for_merge(spark, root, schema, base=kept)
    # one day's clean rows: checked for emptiness and then merged, so computed once
    clean = clean_listings(read_table(spark, data_dir, preset.table), preset, date)
    snap = checkpointed(clean.select("slug", preset.unit_price_col))
    merged = merge_day(spark, open_v, snap, date, fields=(preset.unit_price_col,), emit_tombstones=emit_tombstones,
                       allow_empty=allow_empty)
    return store.write_history(spark, root, str(date), merged, schema, base=base, seq=seq)


def plot_price_history_merge(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Merge one day's clean plots into the kept per-are price history."""
    return price_history_merge(spark, data_dir, date, preset=PLOTS)


def price_history_merge_tombstones(spark: SparkSession, data_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """The daily merge that also opens an all-NULL version for a vanished listing."""
    return price_history_merge(spark, data_dir, date, emit_tombstones=True)


def apartments_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit-price history daily runs over every snapshot date would leave."""
    raw = read_table(spark, data_dir, "apartment_listings")
    cal = snapshot_calendar(raw)
    clean = clean_listings(raw, APARTMENTS).select("snapshot_date", "slug", "sqm_price")
    hist = backfill(clean, cal, keys=["slug"], fields=["sqm_price"])
    return store.write_run(spark, hist, output_root(spark, "apartments_history_backfill", data_dir), "all")


def plots_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-are price history daily plot runs over every snapshot date would leave."""
    raw = read_table(spark, data_dir, "plot_listings")
    cal = snapshot_calendar(raw)
    clean = clean_listings(raw, PLOTS).select("snapshot_date", "slug", "are_price")
    hist = backfill(clean, cal, keys=["slug"], fields=["are_price"])
    return store.write_run(spark, hist, output_root(spark, "plots_history_backfill", data_dir), "all")


def history_replay(spark: SparkSession, data_dir: str, *, root: str | None = None, until=None,
                   days_per_write: int = 7) -> DataFrame:
    """Continue the kept price history through every snapshot date, as consecutive
    daily runs would (optionally only up to the date ``until``).

    ``days_per_write`` dates at a time are computed in one pass (a window over each listing's
    days, seeded with the open versions) and written by one job, each version once, and recorded as one
    history version per date. After a stop, the run resumes after the last date
    recorded, so no date merges twice; to resume, pass the same ``root`` (a new one by default).
    """
    root = root or new_run_dir(spark, "history_replay")
    kept = table_path(data_dir, "apartment_price_history")
    calendar = snapshot_calendar(read_table(spark, data_dir, "apartment_listings"))
    dates = [r[0] for r in calendar.orderBy("day_idx").select("snapshot_date").collect()]
    last = store.latest_run(spark, root)
    todo = [d for d in dates if (last is None or d.isoformat() > last[0])
            and (until is None or d <= as_date(until))]
    clean = clean_apartment_prices(spark, data_dir)
    for i in range(0, len(todo), days_per_write):
        some = todo[i:i + days_per_write]
        open_v, seq, base = store.open_for_merge(spark, root, APARTMENT_PRICE_HISTORY, base=kept)
        within = F.col("snapshot_date").between(F.lit(some[0]), F.lit(some[-1]))
        days = calendar.filter(within).withColumn("day_idx", F.col("day_idx") - dates.index(some[0]))
        parts = replay_parts(open_v, clean.filter(within), days, keys=["slug"], fields=["sqm_price"])
        store.write_history_days(spark, root, parts, APARTMENT_PRICE_HISTORY, [d.isoformat() for d in some],
                                 first_seq=seq, base=base)
    return store.read_history(spark, root, APARTMENT_PRICE_HISTORY, base=kept)


def as_date(value) -> _dt.date:
    """A date from ``datetime.date`` or ISO text."""
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def _summary_backfill(spark, data_dir, preset, summarize, keys, fields, name):
    raw = read_table(spark, data_dir, preset.table)
    cal = snapshot_calendar(raw)
    clean = clean_listings(raw, preset)
    if preset.kind == APARTMENTS.kind:
        from estately.operators.impute import truncate_area
        clean = truncate_area(clean)
    daily = summarize(clean, by=("snapshot_date",))
    hist = backfill(daily, cal, keys=keys, fields=fields)
    return store.write_run(spark, hist, output_root(spark, name, data_dir), "all")


def summary_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned market summary per micro-district and whole market over all dates."""
    return _summary_backfill(spark, data_dir, APARTMENTS, apartment_market_summary, ["slug"],
                             ["object_count", "total_price", "total_square"], "summary_history_backfill")


def plots_summary_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned plot summary per (micro-district, purpose) and per purpose, composite key."""
    return _summary_backfill(spark, data_dir, PLOTS, plot_market_summary, ["slug", "purpose"],
                             ["object_count", "total_price", "total_land_square"],
                             "plots_summary_history_backfill")


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions of the kept price history, measure renamed for analysis."""
    h = read_table(spark, data_dir, "apartment_price_history")
    return h.filter(F.col("is_current")).select(
        "slug", F.col("sqm_price").alias("fact_sqm_price"), "effective_from")


def listing_versions(spark: SparkSession, data_dir: str, slug: str | None = None) -> DataFrame:
    """Every prediction version of one listing (default: the smallest slug).

    The slug becomes a literal filter, which Parquet applies to row-group statistics.
    """
    preds = read_table(spark, data_dir, "price_predictions")
    if slug is None:
        slug = preds.agg(F.min("slug")).first()[0]
    return preds.filter(F.col("slug") == F.lit(slug))


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of broken versioning in the kept history.

    Overlapping pairs are counted with a sweep over each slug's interval start and
    end events (ends before starts at the same instant): each start meets as many
    overlaps as intervals are open at that moment. No pairs are materialised. Each
    slug is summarised once, then one aggregation adds the slugs up.
    """
    h = read_table(spark, data_dir, "apartment_price_history")
    ev = h.filter(F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from"))).select(
        "slug", F.explode(F.array(
            F.struct(F.col("effective_from").alias("t"), F.lit(1).alias("order"), F.lit(1).alias("delta")),
            F.when(F.col("effective_to").isNotNull(), F.struct(
                F.col("effective_to").alias("t"), F.lit(0).alias("order"), F.lit(-1).alias("delta"))),
        )).alias("e")).filter(F.col("e").isNotNull()).select("slug", "e.*")
    w = Window.partitionBy("slug").orderBy("t", "order").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("delta").over(w), F.lit(0))
    overlaps = (ev.select("slug", F.when(F.col("delta") == 1, open_before).otherwise(0).alias("o"))
                .groupBy("slug").agg(F.sum("o").alias("_overlaps")))
    per_slug = h.groupBy("slug").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_current")).alias("_open"),
        F.count_if(F.col("is_current") != F.col("effective_to").isNull()).alias("_mismatch"),
        F.count_if(F.col("effective_to") <= F.col("effective_from")).alias("_empty"))
    j = per_slug.join(overlaps, "slug", "left")
    return j.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_versions"),
        F.count("slug").alias("n_slugs"),
        F.count_if(F.col("_open") > 1).alias("n_multi_open"),
        F.coalesce(F.sum("_overlaps"), F.lit(0)).cast("bigint").alias("n_overlaps"),
        F.coalesce(F.sum("_mismatch"), F.lit(0)).cast("bigint").alias("n_flag_mismatch"),
        F.coalesce(F.sum("_empty"), F.lit(0)).cast("bigint").alias("n_empty"))


def table_preview(spark: SparkSession, data_dir: str, table: str = "apartment_price_history") -> DataFrame:
    """Any 100 rows of a table, queried by name in SQL as the saved catalog queries do.

    ``table`` is an input table or one of the result tables that daily runs have published in this session.
    """
    if table in SCHEMAS:
        register_tables(spark, data_dir, [table])
    return spark.sql(f"SELECT * FROM {table} LIMIT {PREVIEW_ROWS}")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each listing-domain table (row counts from Parquet footers)."""
    from estately.sources.tables import LISTING_TABLES
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows",
                     F.lit(len(spark.read.parquet(table_path(data_dir, t)).columns)).alias("n_columns"))
             for t in LISTING_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
