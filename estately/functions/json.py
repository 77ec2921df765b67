"""JSON helpers over Spark's VARIANT type, for model replies and raw feed bodies.

``try_parse_json`` accepts text after the first complete value, so a text counts as
exactly one JSON value only if it also parses when wrapped as ``[text]`` and as
``{"v": text}``: a stray closing ``]`` breaks the second wrapper and a stray ``}``
the first, while trailing text or a second value breaks both.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
#: All characters that Unicode calls white space.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
#: Member names of type-choice structs.
_CHOICES = {"int", "long", "double"}


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def strict_json(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value (white space aside), else NULL.

    Of an object's repeated keys the last one counts, as JSON readers commonly do; the session setting
    for this is switched on here, since Spark otherwise rejects the whole text.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = trim_unicode(text)
    whole = F.try_parse_json(t)
    as_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(whole.isNotNull() & as_array.isNotNull() & as_member.isNotNull(), whole)


#: Reader options under which only standard JSON counts.
_STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def array_texts(text: Column) -> Column:
    """The elements of a text that is exactly one JSON array, as JSON texts (strings without quotes), else NULL.

    No VARIANT is built, whose size is limited, so the array may be of any size.
    """
    t = trim_unicode(text)
    as_array = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<array<string>>", _STANDARD)
    as_member = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "struct<v: array<string>>", _STANDARD)["v"]
    return F.when(F.size(as_array) == 1, as_member)


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT: object, array, string, boolean, null, number (or NULL)."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.rlike(_NUMERIC_TYPES), F.lit("number"))
            .otherwise(F.lit("other")))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def object_fields(v: Column) -> Column:
    """An object's members as ``map<string, variant>`` (NULL for non-objects)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def key_count(v: Column) -> Column:
    return F.size(object_fields(v))


def member(v: Column, name: str) -> Column:
    """One member of an object as VARIANT (NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_number(v: Column) -> Column:
    """A VARIANT that holds a JSON number, as double; strings, booleans, ... give NULL."""
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC_TYPES), F.try_variant_get(v, "$", "double"))


def json_string(v: Column) -> Column:
    """A VARIANT that holds a JSON string, as string; other kinds give NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_integer(v: Column) -> Column:
    """A VARIANT that holds a JSON integer, as int (NULL otherwise or out of range)."""
    return F.when(F.schema_of_variant(v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"),
                  F.try_variant_get(v, "$", "int"))


def typed_value(v: Column, kind: T.DataType) -> Column:
    """A VARIANT as a value of a column type; a value of another JSON type is NULL.

    Whole numbers fit integer types even when written with a fraction (``3.0``). In a type-choice struct,
    whose members are named after number types, the first member that can hold the number gets it.
    """
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: typed_value(e, kind.elementType))
    if isinstance(kind, T.StructType):
        values = [typed_value(v if set(kind.names) <= _CHOICES else member(v, f.name), f.dataType) for f in kind.fields]
        if set(kind.names) <= _CHOICES:
            values = [value if i == 0 else F.when(F.coalesce(*values[:i]).isNull(), value) for i, value in enumerate(values)]
        return F.when(~F.coalesce(F.schema_of_variant(v) == "VOID", F.lit(True)),
                      F.struct(*[value.alias(f.name) for value, f in zip(values, kind.fields, strict=True)]))
    if isinstance(kind, T.StringType):
        return json_string(v)
    if isinstance(kind, T.BooleanType):
        return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if isinstance(kind, T.IntegralType):
        return F.when(json_number(v) % 1 == 0, F.try_variant_get(v, "$", kind.simpleString()))
    return json_number(v)


def positive_number(v: Column) -> Column:
    """A JSON number greater than zero, as double; anything else gives NULL."""
    n = json_number(v)
    return F.when(n > 0, n)
