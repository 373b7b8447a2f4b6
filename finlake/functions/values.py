"""Typed reads of loosely typed source values: amounts, dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Plain number text: optional sign, digits, optional dot and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Brazilian number text: dot thousands and a comma before the decimals.
BR_NUMBER = r"^[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+$"


def plain_decimal(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """Decimal of plain number text, rounded half up; null otherwise or when
    the value does not fit."""
    dtype = f"decimal({precision},{scale})"
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def loose_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal of plain number text or of text like ``1.234,56``."""
    dtype = f"decimal({precision},{scale})"
    as_plain = F.regexp_replace(F.regexp_replace(text, r"\.", ""), ",", ".")
    return (
        F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype))
        .when(text.rlike(BR_NUMBER), as_plain.try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def json_amount(value: Column, precision: int = 18, scale: int = 2, allow_br: bool = True) -> Column:
    """Decimal of a JSON value that is a number, plain number text or, when
    ``allow_br``, Brazilian number text; null for anything else.

    Numbers are cast straight from the VARIANT (exact for decimals, rounded
    half up to ``scale``, null when out of range); only strings go through
    text parsing.
    """
    dtype = f"decimal({precision},{scale})"
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    parsed = loose_decimal(text, precision, scale) if allow_br else plain_decimal(text, precision, scale)
    is_number = kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
    return F.when(kind == F.lit("STRING"), parsed).when(is_number, F.try_variant_get(value, "$", dtype)).otherwise(F.lit(None).cast(dtype))


def utc_date(time: Column | str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def br_date(text: Column) -> Column:
    """Date of ``d/M/yyyy`` text (leading zeros optional), else null."""
    return F.try_to_date(text, "d/M/yyyy")


def json_br_date(value: Column) -> Column:
    return br_date(F.try_variant_get(value, "$", "string"))


def iso_timestamp(text: Column) -> Column:
    """Timestamp of ``yyyy-MM-ddTHH:mm:ss`` text in UTC, else null."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def sql_timestamp(text: Column) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text naming a
    real time, else null."""
    return F.coalesce(
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
               F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))),
    )


def strict_sql_timestamp(text: Column) -> Column:
    """Timestamp of exactly ``yyyy-MM-dd HH:mm:ss`` text naming a real time."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
    )
