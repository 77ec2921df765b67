"""Column expressions shared by the listing operators.

All of them are built from Spark SQL functions, so they compile into whole-stage
code and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The two forms in which sellers' edit times arrive: ISO-like and day-first.
SOURCE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm")

#: Offset of the marketplace's local clock from UTC.
LOCAL_UTC_OFFSET = "+06:00"


def as_double(col: Column, data_type: T.DataType) -> Column:
    """A number as double; a type-choice struct gives its non-NULL branch."""
    if isinstance(data_type, T.StructType):
        return F.coalesce(*[col.getField(f.name).cast("double") for f in data_type.fields])
    return col.cast("double")


def field_type(schema: T.StructType, path: str) -> T.DataType:
    """Type of a nested field given as ``a.b`` (array elements via ``a[]``)."""
    current: T.DataType = schema
    for part in path.split("."):
        if part.endswith("[]"):
            current = current[part[:-2]].dataType.elementType
        else:
            current = current[part].dataType
    return current


def price_element(prices: str = "prices", index: int = 1) -> Column:
    """Element ``index`` (0-based) of the prices array; NULL when it is too short."""
    return F.get(F.col(prices), index)


def source_timestamp(col: Column, offset: str = LOCAL_UTC_OFFSET) -> Column:
    """Parse a seller's local edit time in either known form to an instant, else NULL."""
    return F.coalesce(*[
        F.try_to_timestamp(F.concat(col, F.lit(" " + offset)), F.lit(fmt + " XXX"))
        for fmt in SOURCE_TIME_FORMATS
    ])


def plot_purpose(document: Column) -> Column:
    """'construction' for code 6 without 7, 'sown' for 7 without 6, else NULL.

    ``array_contains`` is NULL when the code is absent and the list holds a NULL,
    so a list such as ``[6, NULL]`` has no purpose.
    """
    has6 = F.array_contains(document, 6)
    has7 = F.array_contains(document, 7)
    return (F.when(has6 & ~has7, F.lit("construction"))
            .when(has7 & ~has6, F.lit("sown")))


def has_text(col: Column) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.coalesce(col.rlike(r"(?U)\S"), F.lit(False))


def plain_decimal(col: Column) -> Column:
    """A number as plain decimal text (no exponent, no trailing zeros)."""
    text = F.format_string("%.10f", col.cast("double"))
    return F.regexp_replace(text, r"\.?0+$", "")


def utc_midnight(date_col: Column) -> Column:
    """The instant a date starts in UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * 86400)


def utc_date(ts_col: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts_col) / 86400).cast("int"))


def date_lit(value) -> Column:
    """A DATE literal from ``datetime.date`` or ``'yyyy-MM-dd'``."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def utc_instant_lit(value) -> Column:
    """A TIMESTAMP literal at UTC from a date, datetime or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        seconds = value.timestamp()
    else:
        seconds = _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc).timestamp()
    return F.timestamp_micros(F.lit(int(round(seconds * 1_000_000))))


def truncate_to_int(col: Column) -> Column:
    """Truncate toward zero to int; NULL when out of range."""
    return col.cast("double").try_cast("int")
