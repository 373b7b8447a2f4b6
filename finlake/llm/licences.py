"""Recognising licence texts by a digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.licence_texts import LICENCE_TEXTS
from finlake.llm.tables import text_row_key
from finlake.sources.tables import read_table

# Spellings that licences are copied with, and the one that stands for them.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "honour": "honor",
    "judgement": "judgment",
    "organisation": "organization",
    "authorised": "authorized",
    "recognised": "recognized",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
}


# What follows a copyright notice in licences and licence statements, so that a
# notice ends there when no paragraph does.
AFTER_NOTICES = [
    "permission is hereby granted",
    "permission to use copy",
    "redistribution and use in source",
    "everyone is permitted to copy",
    "this (?:program|library) is free software",
    "(?:this program|gnomovision) comes with",
    "contributor s",
    "(?:this work is )?(?:licensed|released) under",
    "(?:the )?mit license",
    "isc license",
    "bsd (?:zero|2|3) clause license",
    "apache license",
    "gnu (?:lesser |library )?general public license",
    "mozilla public license",
    "creative commons legal code",
]
# A notice has the sign or a year, real or to be filled in; other mentions of
# copyright are part of the licence. ¶ stands for the end of a paragraph, where a
# notice ends at the latest, however many holders it names.
_NOTICE = r"(?:copyright © |copyright (?=(?:\d{4}|yyyy|year) )|© (?:copyright )?(?=\d{4} ))"
_NOTICES = rf"(?<= ){_NOTICE}.*?(?=(?<= )(?:{'|'.join([_NOTICE, *AFTER_NOTICES])})|¶|$)"

# Parts of words of which every known text has one. Making a text canonical never
# adds them, so a line without any is no licence.
LICENCE_WORDS = "licen|permi|redistribut|copyright"


def canonical_text(text: Column) -> Column:
    """The text without copyright notices, case, punctuation and line breaks,
    with one spelling for equivalent ones; empty for null."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\(c\)", "©")
    text = F.regexp_replace(text, r"\n(?:[^\p{L}\p{N}©\n]*\n)+", "¶")
    text = F.regexp_replace(F.regexp_replace(text, r"([©¶])", " $1 "), r"[^\p{L}\p{N}©¶]+", " ")
    text = F.concat(F.lit(" "), F.trim(text), F.lit(" "))
    for old, new in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(f" {old} "), F.lit(f" {new} "))
    text = F.regexp_replace(F.replace(text, F.lit(" all rights reserved "), F.lit(" ")), _NOTICES, "")
    return F.trim(F.regexp_replace(F.translate(text, "©¶", "c "), " +", " "))


def licence_digests(spark: SparkSession, texts: dict[str, list[str]] = LICENCE_TEXTS) -> DataFrame:
    """``digest`` and ``licence`` of every known text."""
    rows = [(name, text) for name, known in texts.items() for text in known]
    table = spark.createDataFrame(rows, "licence string, text string")
    return table.select(F.sha2(canonical_text(F.col("text")), 256).alias("digest"), "licence").dropDuplicates(["digest"])


def scan_licences(documents: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Match whole texts, and each of their lines as a text of its own, with known digests.

    One row per document: ``doc_id``, ``digest`` of the canonical text,
    ``licence`` if the whole text is a known one, and ``notices``: the licences
    that single lines of it state, sorted, once each. Null and blank texts have
    the digest of the empty text and no licence.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), *text_row_key(doc_id, text), F.col(text).alias("text"))
    lines = rows.select("row_id", "row_hash", F.explode(F.split("text", "\n")).alias("line")).where(F.lower("line").rlike(LICENCE_WORDS))
    notices = (
        lines.select("row_id", "row_hash", F.sha2(canonical_text(F.col("line")), 256).alias("digest"))
        .join(known, "digest")
        .groupBy("row_id", "row_hash")
        .agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    )
    whole = rows.select("doc_id", "row_id", "row_hash", F.sha2(canonical_text(F.col("text")), 256).alias("digest"))
    return (
        whole.join(known, "digest", "left")
        .join(notices, ["row_id", "row_hash"], "left")
        .select("doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Known licences that documents consist of or state in a line."""
    return scan_licences(read_table(spark, tables, "documents"), licence_digests(spark))
