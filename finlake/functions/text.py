"""Text cleaning expressions shared by the Bronze, Silver and Gold steps."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Accented letters folded in column names, and the letters they become.
NAME_FOLD_FROM = "çãõáéíóú"
NAME_FOLD_TO = "caoaeiou"


def normalize_name(name: Column) -> Column:
    """Bronze column name of a raw key.

    Lower-cased, space, dot and hyphen turned into underscore, and the letters
    ç ã õ á é í ó ú folded to c a o a e i o u; other characters stay.
    """
    lowered = F.lower(name)
    underscored = F.regexp_replace(lowered, r"[ .\-]", "_")
    return F.translate(underscored, NAME_FOLD_FROM, NAME_FOLD_TO)


def normalize_name_py(name: str) -> str:
    """The same rule as :func:`normalize_name` for names known on the driver."""
    out = name.lower()
    for ch in " .-":
        out = out.replace(ch, "_")
    return out.translate(str.maketrans(NAME_FOLD_FROM, NAME_FOLD_TO))


@F.pandas_udf(StringType())
def unicode_nfc(text: pd.Series) -> pd.Series:
    """The text in Unicode NFC. Use it on distinct values, of which there are few."""
    return text.str.normalize("NFC")


def blank_to_null(text: Column) -> Column:
    """Null for text that is empty after trimming; the trimmed text otherwise."""
    trimmed = F.trim(text)
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def digits_only(text: Column) -> Column:
    """The digits of the text, or null when it has none."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    return F.when(digits == F.lit(""), F.lit(None).cast("string")).otherwise(digits)


def trimmed_lower(text: Column) -> Column:
    return F.lower(F.trim(text))


def trimmed_upper(text: Column) -> Column:
    return F.upper(F.trim(text))


def canonical_label(text: Column, labels: list[str]) -> Column:
    """Map text, trimmed, without regard to case and with accents composed or
    not, to one of ``labels``; null when none matches."""
    cleaned = F.lower(F.trim(text))
    for letter in sorted({c for label in labels for c in label.lower() if unicodedata.decomposition(c)}):
        cleaned = F.replace(cleaned, F.lit(unicodedata.normalize("NFD", letter)), F.lit(letter))
    return F.coalesce(*[F.when(cleaned == F.lit(label.lower()), F.lit(label)) for label in labels])
