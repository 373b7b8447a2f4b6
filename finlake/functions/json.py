"""Column expressions over JSON response bodies.

Bodies are parsed once into Spark's VARIANT type, which keeps every digit of
decimal numbers and lets later steps read fields without re-parsing text.
Everything here is a plain ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null when the text is null or not JSON."""
    return F.try_parse_json(_col(text))


def is_json_object_text(text: Column | str) -> Column:
    """True when the text, ignoring leading white space, opens a JSON object.

    Combined with a successful parse this tells an object from a list or a
    scalar without walking the whole parsed value.
    """
    return F.coalesce(_col(text).rlike(r"^\s*\{"), F.lit(False))


def field(value: Column, name: str, type_name: str = "variant") -> Column:
    """Read a top-level key of a VARIANT object, null when absent or mistyped.

    JSON paths have no escapes, so a key with an apostrophe is put in double
    quotes, and one with both kinds of quotes is looked up in the object's map.
    """
    if "'" in name and '"' in name:
        return F.try_variant_get(F.try_element_at(as_object(value), F.lit(name)), "$", type_name)
    quote = '"' if "'" in name else "'"
    return F.try_variant_get(value, f"$[{quote}{name}{quote}]", type_name)


def is_false(value: Column) -> Column:
    """True only for the JSON boolean ``false``."""
    return F.coalesce(F.to_json(value) == F.lit("false"), F.lit(False))


def as_array(value: Column) -> Column:
    """The VARIANT as ``array<variant>``, null unless it is a JSON list."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """The VARIANT as ``map<string,variant>``, null unless it is a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    return as_object(value).isNotNull()


def object_keys(value: Column) -> Column:
    """Top-level keys of a JSON object VARIANT, null for anything else."""
    return F.map_keys(as_object(value))


def plain_number_text(number_text: Column) -> Column:
    """Rewrite scientific notation such as ``1.25E3`` as plain ``1250``.

    Spark renders doubles with an exponent; callers want decimal text of equal
    value. The number goes through a decimal (18 places, or none for very large
    values) and loses its trailing zeros; text without an exponent passes
    through unchanged.
    """
    as_decimal = F.coalesce(number_text.try_cast("decimal(38,18)"), number_text.try_cast("decimal(38,0)")).cast("string")
    plain = F.regexp_replace(F.regexp_replace(as_decimal, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0+$", "")
    return F.when(number_text.contains("E"), F.coalesce(plain, number_text)).otherwise(number_text)


def value_text(value: Column) -> Column:
    """Render one JSON value as text.

    Strings unchanged, numbers as plain decimal text of equal value, booleans
    as ``true``/``false``, objects and lists as JSON text, JSON null as null.
    """
    js = F.to_json(value)
    first = F.substring(js, 1, 1)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
        .when(first == F.lit('"'), F.try_variant_get(value, "$", "string"))
        .when(first.isin("{", "[", "t", "f"), js)
        .otherwise(plain_number_text(js))
    )


def column_type(variant_schema: str) -> str:
    """The column type for a schema that ``schema_of_variant_agg`` found:
    fractions as DOUBLE, and text where values of several kinds meet or none was
    found. Quoted names stay as they are."""
    types = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
    kinds = r"`(?:[^`]|``)*`|\b(?:OBJECT|VARIANT|VOID)\b(?!:)|\bDECIMAL\([0-9]+, ?[1-9][0-9]*\)"
    return re.sub(kinds, lambda m: "DOUBLE" if m[0].startswith("DECIMAL") else types.get(m[0], m[0]), variant_schema)


def scalar_text(value: Column) -> Column:
    """Text of a string or number JSON value; null for other kinds."""
    js = F.to_json(value)
    first = F.substring(js, 1, 1)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
        .when(first == F.lit('"'), F.try_variant_get(value, "$", "string"))
        .when(first.isin("{", "[", "t", "f"), F.lit(None).cast("string"))
        .otherwise(plain_number_text(js))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
