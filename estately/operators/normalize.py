"""Flatten raw snapshot rows, keep one copy per listing and date, drop unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estately.functions.columns import (
    as_double, field_type, plot_purpose, price_element, source_timestamp,
)
from estately.plans.presets import APARTMENTS, PLOTS, ListingPreset


def flatten_apartments(raw: DataFrame, keep=()) -> DataFrame:
    """Typed flat apartment rows: type-choice numbers collapsed, USD price picked.

    ``price_usd`` and the site's ``sqm_price`` come from element 1 of ``prices``;
    ``source_updated_at`` is the seller's edit time parsed as local time. Columns named in ``keep`` stay as they are.
    """
    s = raw.schema
    usd = price_element("prices", 1)
    return raw.select(
        "snapshot_date", "fetched_at", "slug", "type_id", "category", "document",
        "district", "micro_district", "longitude", "latitude",
        as_double(usd.getField("price"), field_type(s, "prices[].price")).alias("price_usd"),
        usd.getField("m2_price").cast("double").alias("sqm_price"),
        as_double(F.col("square"), s["square"].dataType).alias("square"),
        as_double(F.col("kitchen_square"), s["kitchen_square"].dataType).alias("kitchen_square"),
        as_double(F.col("ceiling_height"), s["ceiling_height"].dataType).alias("ceiling_height"),
        "toilet", "rooms", "floor", "floors", "year", "serie", "condition", "description",
        source_timestamp(F.col("updated_at")).alias("source_updated_at"), *keep,
    )


def flatten_plots(raw: DataFrame, keep=()) -> DataFrame:
    """Typed flat plot rows with ``purpose`` derived from the document codes."""
    s = raw.schema
    usd = price_element("prices", 1)
    return raw.select(
        "snapshot_date", "fetched_at", "slug", "type_id", "category", "region", "document",
        "land_location", "district", "micro_district", "longitude", "latitude",
        as_double(usd.getField("price"), field_type(s, "prices[].price")).alias("price_usd"),
        usd.getField("are_price").cast("double").alias("are_price"),
        as_double(F.col("land_square"), s["land_square"].dataType).alias("land_square"),
        "description",
        source_timestamp(F.col("updated_at")).alias("source_updated_at"),
        plot_purpose(F.col("document")).alias("purpose"), *keep,
    )


def flatten(raw: DataFrame, preset: ListingPreset, keep=()) -> DataFrame:
    return flatten_apartments(raw, keep) if preset.kind == APARTMENTS.kind else flatten_plots(raw, keep)


#: Columns that break remaining ties between copies, most complete first.
TIE_BREAKERS = ("micro_district", "sqm_price", "are_price", "square", "land_square",
                "district", "rooms", "longitude", "latitude")


def latest_copy(df: DataFrame, keys=("snapshot_date", "slug"), order: list[Column] | None = None) -> DataFrame:
    """One row per key: the latest seller edit (unknown last), then the lowest price.

    Remaining ties (copies equal in both) are broken deterministically: latest
    landing, then the copy with a micro-district, unit price and area present, then
    the lowest unit price and area, then district, rooms and position, so the same
    input gives the same pick. Only narrow columns take part: a wide text column in
    the sort would be carried through the shuffle for every row.
    Rows with a NULL key are dropped. Spark plans ``row_number() = 1`` with a partial
    per-partition limit before the shuffle, so repeated copies are reduced map-side.
    """
    if order is None:
        cols = set(df.columns)
        order = [F.col("source_updated_at").desc_nulls_last(), F.col("price_usd").asc_nulls_last(),
                 F.col("fetched_at").desc_nulls_last()]
        order += [F.col(c).asc_nulls_last() for c in TIE_BREAKERS if c in cols]
    w = Window.partitionBy(*keys).orderBy(*order)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null)
              .withColumn("_copy", F.row_number().over(w))
              .filter(F.col("_copy") == 1)
              .drop("_copy"))


def usable(df: DataFrame, preset: ListingPreset) -> DataFrame:
    """Keep rows with a positive site unit price and area and a micro-district.

    Plots also need a purpose. Runs after :func:`latest_copy`: the chosen copy decides.
    """
    cond = ((F.col(preset.unit_price_col) > 0) & (F.col(preset.area_col) > 0)
            & F.col("micro_district").isNotNull())
    if preset.kind == PLOTS.kind:
        cond = cond & F.col("purpose").isNotNull()
    return df.filter(cond)


def valid_listings(raw: DataFrame, preset: ListingPreset, date=None, keep=()) -> DataFrame:
    """Flatten, deduplicate per (snapshot_date, slug) and keep usable rows.

    With ``date`` the snapshot filter is applied to the raw scan, so Parquet skips
    other days' row groups (or partitions).
    """
    from estately.functions.columns import date_lit
    if date is not None:
        raw = raw.filter(F.col("snapshot_date") == date_lit(date))
    return usable(latest_copy(flatten(raw, preset, keep)), preset)


def recompute_unit_price(df: DataFrame, preset: ListingPreset) -> DataFrame:
    """Unit price = total price / area (NULL when the price is NULL)."""
    return df.withColumn(preset.unit_price_col,
                         F.try_divide(F.col("price_usd"), F.col(preset.area_col)))


def price_band(df: DataFrame, preset: ListingPreset) -> DataFrame:
    """Keep rows strictly inside the unit-price band; an exempt purpose always stays."""
    u = F.col(preset.unit_price_col)
    inside = (u > preset.band_low) & (u < preset.band_high)
    if preset.band_exempt_purpose:
        inside = (F.col("purpose") == preset.band_exempt_purpose) | inside
    return df.filter(inside)


def clean_listings(raw: DataFrame, preset: ListingPreset, date=None, keep=()) -> DataFrame:
    """Valid rows with the unit price recomputed from price and area, inside the band."""
    return price_band(recompute_unit_price(valid_listings(raw, preset, date, keep), preset), preset)


def search_filter(df: DataFrame, preset: ListingPreset) -> DataFrame:
    """The marketplace search: map box (inclusive), type, category, document, region.

    ``document`` must share a code with the searched ones; NULL coordinates, a NULL
    or empty document list fail.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    cond = (lat.between(*preset.lat_range) & lon.between(*preset.lon_range)
            & F.col("type_id").isin(list(preset.type_ids))
            & (F.col("category") == preset.category)
            & F.arrays_overlap(F.col("document"), F.array(*[F.lit(d) for d in preset.documents])))
    if preset.region is not None:
        cond = cond & (F.col("region") == preset.region)
    return df.filter(cond)
