"""Receivable and payable titles: the Silver table and the Gold reports
built on it (collections, aging, due schedules, cash flow, payment habits)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.json import field
from finlake.functions.text import blank_to_null
from finlake.functions.values import br_date, json_amount
from finlake.operators.payloads import latest_per_key
from finlake.operators.sales import RECORD_ORDER, endpoint_records

RECEIVABLES = "titulos_receber"
PAYABLES = "titulos_pagar"


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def silver_titles(responses: DataFrame, endpoint: str = RECEIVABLES) -> DataFrame:
    """Typed titles deduplicated to the latest fetched version per business
    key (company, title number, installment, each trimmed).

    Records with a null or blank key part are dropped. Dates are read as
    d/M/yyyy, amounts as DECIMAL(18,2) from numbers, plain decimal text or
    ``1.234,56`` text; ``situacao`` is trimmed and lower-cased, blank as null.
    """
    rec = F.col("record")
    keys = {"codigo_empresa": "CodigoEmpresa", "numero_titulo": "NumeroTitulo", "parcela": "Parcela"}
    party, party_col = ("CodigoFornecedor", "codigo_fornecedor") if endpoint == PAYABLES else ("CodigoCliente", "codigo_cliente")
    values = {
        party_col: F.trim(field(rec, party, "string")),
        "data_emissao": br_date(field(rec, "DataEmissao", "string")),
        "data_vencimento": br_date(field(rec, "DataVencimento", "string")),
        "data_pagamento": br_date(field(rec, "DataPagamento", "string")),
        "valor_titulo": json_amount(field(rec, "ValorTitulo")),
        "valor_pago": json_amount(field(rec, "ValorPago")),
        "situacao": blank_to_null(F.lower(field(rec, "Situacao", "string"))),
    }
    typed = endpoint_records(responses, endpoint).select(
        *[blank_to_null(field(rec, key, "string")).alias(column) for column, key in keys.items()],
        *RECORD_ORDER,
        *[value.alias(column) for column, value in values.items()],
    )
    return latest_per_key(typed.dropna(subset=list(keys)), list(keys), RECORD_ORDER, list(values))


def outstanding(closed: tuple[str, ...]) -> Column:
    """Title value minus paid (nulls as 0), or 0 when the status is closed."""
    open_amount = F.coalesce(F.col("valor_titulo"), _zero()) - F.coalesce(F.col("valor_pago"), _zero())
    return F.when(F.coalesce(F.col("situacao").isin(*closed), F.lit(False)), _zero()).otherwise(open_amount)


def gold_collections_summary(titles: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer at ``as_of``: titles, outstanding, overdue and settled
    amounts. Cancelled titles are left out; settled titles owe nothing."""
    live = titles.where(F.coalesce(F.col("situacao") != F.lit("cancelado"), F.lit(True)))
    owed = live.withColumn("outstanding", outstanding(("liquidado",)))
    overdue = F.when(F.col("data_vencimento") < F.lit(as_of), F.col("outstanding")).otherwise(_zero())
    return owed.groupBy("codigo_cliente").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("outstanding").cast("decimal(38,2)").alias("outstanding"),
        F.sum(overdue).cast("decimal(38,2)").alias("overdue"),
        F.sum(F.coalesce(F.col("valor_pago"), _zero())).cast("decimal(38,2)").alias("settled"),
    )


def receivables_aging(titles: DataFrame, as_of: dt.date) -> DataFrame:
    """Outstanding receivables per company in past-due buckets at ``as_of``."""
    live = titles.where(F.coalesce(F.col("situacao") != F.lit("cancelado"), F.lit(True)))
    owed = live.withColumn("amount", outstanding(("liquidado",))).where(
        (F.col("amount") > 0) & F.col("data_vencimento").isNotNull()
    )
    days = F.datediff(F.lit(as_of), F.col("data_vencimento"))
    bucket = (
        F.when(days <= 0, "not_due")
        .when(days <= 30, "1_30")
        .when(days <= 60, "31_60")
        .when(days <= 90, "61_90")
        .otherwise("over_90")
    )
    return owed.groupBy("codigo_empresa", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )


def monday_on_or_before(day: Column) -> Column:
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def payables_due_schedule(payables: DataFrame, as_of: dt.date, horizon_days: int = 55) -> DataFrame:
    """Outstanding payables per company and week (Monday start) due from
    ``as_of`` through ``as_of + horizon_days``."""
    owed = payables.withColumn("amount", outstanding(("liquidado", "cancelado"))).where(
        (F.col("amount") > 0)
        & (F.col("data_vencimento") >= F.lit(as_of))
        & (F.col("data_vencimento") <= F.lit(as_of + dt.timedelta(days=horizon_days)))
    )
    return owed.groupBy("codigo_empresa", monday_on_or_before(F.col("data_vencimento")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("titles"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )


def cash_flow_projection(spark: SparkSession, receivables: DataFrame, payables: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily inflow, outflow, net and running net over ``days`` days from
    ``as_of``, every day present, from outstanding titles."""
    end = as_of + dt.timedelta(days=days - 1)

    def flows(titles: DataFrame, name: str) -> DataFrame:
        owed = titles.withColumn("amount", outstanding(("liquidado", "cancelado"))).where(
            (F.col("amount") > 0) & F.col("data_vencimento").between(F.lit(as_of), F.lit(end))
        )
        return owed.groupBy(F.col("data_vencimento").alias("day")).agg(F.sum("amount").alias(name))

    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(as_of), F.lit(end))).alias("day"))
    zero = F.lit(0).cast("decimal(38,2)")
    daily = (
        calendar.join(flows(receivables, "inflow"), "day", "left")
        .join(flows(payables, "outflow"), "day", "left")
        .select(
            "day",
            F.coalesce(F.col("inflow").cast("decimal(38,2)"), zero).alias("inflow"),
            F.coalesce(F.col("outflow").cast("decimal(38,2)"), zero).alias("outflow"),
        )
        .withColumn("net", (F.col("inflow") - F.col("outflow")).cast("decimal(38,2)"))
    )
    # The calendar holds ``days`` rows, so one ordered window over it is small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_net", F.sum("net").over(running).cast("decimal(38,2)"))


def customer_days_to_pay(titles: DataFrame) -> DataFrame:
    """Per customer with settled titles: count, mean and largest delay in days
    after the due date, and the share paid late."""
    settled = titles.where(
        (F.col("situacao") == F.lit("liquidado")) & F.col("data_vencimento").isNotNull() & F.col("data_pagamento").isNotNull()
    ).withColumn("delay", F.datediff("data_pagamento", "data_vencimento"))
    return settled.groupBy("codigo_cliente").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("delay").cast("double").alias("avg_days_late"),
        F.avg(F.when(F.col("delay") > 0, 1.0).otherwise(0.0)).alias("late_share"),
        F.max("delay").cast("int").alias("max_days_late"),
    )


def supplier_names(responses: DataFrame) -> DataFrame:
    recs = endpoint_records(responses, "consultar_fornecedor").withColumn(
        "codigo_fornecedor", F.trim(field(F.col("record"), "Codigo", "string"))
    )
    latest = latest_per_key(recs, ["codigo_fornecedor"], RECORD_ORDER, ["record"])
    return latest.select("codigo_fornecedor", F.trim(field(F.col("record"), "RazaoSocial", "string")).alias("nome"))


def supplier_spend(payables: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Amounts paid per supplier and payment month, with the supplier name."""
    paid = payables.where((F.col("valor_pago") > 0) & F.col("data_pagamento").isNotNull())
    totals = paid.groupBy("codigo_fornecedor", F.date_format("data_pagamento", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("titles"), F.sum("valor_pago").cast("decimal(38,2)").alias("paid")
    )
    return totals.join(suppliers, "codigo_fornecedor", "left").select(
        "codigo_fornecedor", "month", "nome", "titles", "paid"
    )
