"""Generic Silver steps: first-in-list deduplication, latest-version
deduplication and conforming facts to dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.text import trimmed_upper
from finlake.operators.payloads import latest_per_key


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """Keep the first row per ``keys`` in ``order`` (a null key is a group of
    its own), whatever else the row holds."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order_cols)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("_first")[c].alias(c) for c in columns])


def company_dimension(company_bronze: DataFrame, state_region: DataFrame) -> DataFrame:
    """One row per company code: the latest Bronze copy (by extraction, then
    processing time), trimmed name, trimmed upper-case state and its region."""
    companies = company_bronze.where(F.col("codigo").isNotNull())
    latest = latest_per_key(companies, ["codigo"], ["_extracted_at", "_processed_at"], ["nome", "uf"])
    dim = latest.select("codigo", F.trim("nome").alias("nome_empresa"), trimmed_upper(F.col("uf")).alias("uf_empresa"))
    regions = state_region.select(F.col("uf").alias("uf_empresa"), F.col("regiao").alias("regiao_empresa"))
    return dim.join(regions, "uf_empresa", "left").select("codigo", "nome_empresa", "uf_empresa", "regiao_empresa")


def conform(receivables: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach company name, state and region to each receivable; rows with
    no matching company keep nulls. The dimension has one row per code, so
    no receivable is repeated."""
    joined = receivables.join(dimension, receivables["codigo_empresa"] == dimension["codigo"], "left")
    return joined.select("codigo_empresa", "numero_titulo", "parcela", "nome_empresa", "uf_empresa", "regiao_empresa")
