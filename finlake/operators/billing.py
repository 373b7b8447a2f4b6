"""Reports over the raw invoice extract of the operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.text import trimmed_upper
from finlake.functions.values import PLAIN_NUMBER, plain_decimal, sql_timestamp, strict_sql_timestamp
from finlake.operators.payloads import latest_per_key

EXTRACT_COLUMNS = [
    "idFaturaBruta", "idFaturaDownload", "situacao", "num_fatura", "valorFatura",
    "dataVencimento", "idCliente", "mesReferencia", "dataExtracao",
]


def processed_invoices(extract: DataFrame) -> DataFrame:
    """One version per invoice number among processed rows: the latest
    extraction, ties to the larger id; ``valor`` is the amount as a decimal
    of plain number text, else null."""
    processed = extract.where(trimmed_upper(F.col("situacao")) == F.lit("PROCESSADA"))
    latest = latest_per_key(processed, ["num_fatura"], ["dataExtracao", "idFaturaBruta"], ["idCliente", "mesReferencia", "valorFatura"])
    return latest.withColumn("valor", plain_decimal(F.col("valorFatura"), 38, 10))


def monthly_billing_by_client(extract: DataFrame) -> DataFrame:
    """Invoice count and billed amount per client and reference month."""
    return processed_invoices(extract).groupBy("idCliente", "mesReferencia").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("valor").cast("decimal(38,10)").alias("billed")
    )


def top_clients_by_billing(extract: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest billed total, ties to the smaller id."""
    per_client = processed_invoices(extract).groupBy("idCliente").agg(
        F.coalesce(F.sum("valor"), F.lit(0).cast("decimal(38,10)")).cast("decimal(38,10)").alias("billed")
    )
    order = [F.col("billed").desc(), F.col("idCliente").asc()]
    top = per_client.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so ranking it in one window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "idCliente", "billed")


def invoice_extract_duplicates(extract: DataFrame) -> DataFrame:
    """Invoice numbers extracted more than once, with how much they disagree."""
    grouped = extract.groupBy("num_fatura").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.count_distinct("valorFatura").alias("distinct_values"),
        F.min("dataExtracao").alias("first_extracted"),
        F.max("dataExtracao").alias("last_extracted"),
        F.count_distinct("idCliente").alias("clients"),
    )
    return grouped.where(F.col("extractions") > 1)


def extract_batch_summary(extract: DataFrame) -> DataFrame:
    """Quality of each download batch: rows, processed, errors and unusable
    amounts or due dates."""
    status = trimmed_upper(F.col("situacao"))
    bad_amount = F.col("valorFatura").isNull() | ~F.col("valorFatura").rlike(PLAIN_NUMBER)
    bad_due = strict_sql_timestamp(F.col("dataVencimento")).isNull()
    return extract.groupBy("idFaturaDownload").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(status == "PROCESSADA", F.lit(False))).alias("processed"),
        F.count_if(F.coalesce(status == "ERRO", F.lit(False))).alias("errors"),
        F.count_if(bad_amount).alias("bad_amount"),
        F.count_if(bad_due).alias("bad_due"),
        F.min("dataExtracao").alias("first_extracted"),
        F.max("dataExtracao").alias("last_extracted"),
    )


def approx_distinct_clients(extract: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct clients per reference month."""
    return extract.groupBy("mesReferencia").agg(F.approx_count_distinct("idCliente", rsd).cast("bigint").alias("approx_clients"))


def approx_billing_quantiles(extract: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice amounts per
    month; each result is an input value of rank error at most 1/accuracy."""
    values = extract.where(F.col("valorFatura").rlike(PLAIN_NUMBER)).withColumn("v", F.col("valorFatura").try_cast("double"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("mesReferencia").agg(q.alias("q")).select(
        "mesReferencia", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_clients(extract: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients holding at least ``share`` of the rows, with their row counts.

    Counts are combined map-side per task, so a hot client costs one partial
    count per task; the threshold compares with the total row count, a scalar
    subquery of the same plan.
    """
    total = extract.agg(F.count(F.lit(1))).scalar()
    counts = extract.groupBy("idCliente").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def typed_snapshot(extract: DataFrame) -> DataFrame:
    """The invoice snapshot with declared types: amount DECIMAL(38,10) from
    plain number text, due date TIMESTAMP from SQL date or time text."""
    return extract.withColumns(
        {
            "valorFatura": plain_decimal(F.col("valorFatura"), 38, 10),
            "dataVencimento": sql_timestamp(F.col("dataVencimento")),
        }
    )


# Declared Silver types of the invoice snapshot checked by ``quality_checks``.
DECLARED_INVOICE_TYPES = {
    "idFaturaBruta": "bigint",
    "num_fatura": "string",
    "valorFatura": "decimal(38,10)",
    "dataVencimento": "timestamp",
}


def quality_checks(typed: DataFrame) -> DataFrame:
    """Named data tests with their violation counts, in one aggregate."""
    types = dict(typed.dtypes)
    schema_ok = all(types.get(name) == kind for name, kind in DECLARED_INVOICE_TYPES.items())
    counts = typed.agg(
        F.count_if(F.col("idFaturaBruta").isNull()).alias("not_null_idFaturaBruta"),
        F.count_if(F.col("valorFatura").isNull()).alias("not_null_valorFatura"),
        F.count_if(F.col("dataVencimento").isNull()).alias("not_null_dataVencimento"),
        (F.count("num_fatura") - F.count_distinct("num_fatura")).alias("unique_num_fatura"),
        F.count_if(F.col("valorFatura") < 0).alias("non_negative_valorFatura"),
        F.lit(0 if schema_ok else 1).cast("bigint").alias("schema_declared"),
    )
    names = counts.columns
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names])).alias("c")
    ).select("c.*")
    return stacked.withColumn("passed", F.col("violations") == 0)


def snapshot_cast_rejects(extract: DataFrame) -> DataFrame:
    """Non-blank declared values that fail their cast, so silent nulls in the
    typed snapshot are visible. One scan: each row yields one candidate per
    declared column, kept when it is rejected."""
    declared = {
        "valorFatura": plain_decimal(F.col("valorFatura"), 38, 10),
        "dataVencimento": sql_timestamp(F.col("dataVencimento")),
    }
    candidates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            (F.col(name).isNotNull() & (F.trim(F.col(name)) != F.lit("")) & typed.isNull()).alias("rejected"),
        )
        for name, typed in declared.items()
    ]
    exploded = extract.select("idFaturaBruta", F.explode(F.array(*candidates)).alias("c"))
    return exploded.where(F.col("c.rejected")).select("idFaturaBruta", "c.column_name", "c.raw_value")


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """A repeatable sample: the first ``n`` rows by ``order``."""
    return df.orderBy(*order).limit(n)
