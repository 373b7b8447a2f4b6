"""Planning incremental loads as tables: load windows, period grids, company
lists and request parameters.

A plan row is one request: ``endpoint``, ``parameter_key`` (the period key
recorded in the ledger), ``params`` (request parameters) and the ``period``
(a day, or the first day of a month) it covers. Grids are generated per row
with ``sequence`` + ``explode``, so no join is needed to cross companies
with days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from finlake.functions.values import br_date

INVOICES = "consultar_faturas"
SALES_ORDERS = "pedidos_vendas"
RECEIVABLES = "titulos_receber"
PAYABLES = "titulos_pagar"
BALANCES = "consulta_saldo_contabil"
SUPPLIERS = "consultar_fornecedor"

# Endpoints requested once per day, with the parameter pair naming the day.
DAY_ENDPOINTS = {
    SALES_ORDERS: ("DataEmissaoInicio", "DataEmissaoFim"),
    RECEIVABLES: ("DataVencimentoInicio", "DataVencimentoFim"),
    PAYABLES: ("DataVencimentoInicio", "DataVencimentoFim"),
}
# Key of the supplier list, which is requested once without parameters.
ALL_KEY = "todos"

PLAN_SCHEMA = "endpoint string, parameter_key string, params map<string,string>, period date, grain string"


def days(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty when reversed."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def months(start: Column, end: Column) -> Column:
    """First day of every month from the month of ``start`` through the month
    of ``end``, crossing year ends; empty when ``start`` is after ``end``."""
    first = F.trunc(start, "MM")
    last = F.trunc(end, "MM")
    return F.when(start <= end, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))


def day_grid(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of the window (column ``day``)."""
    return spark.range(1).select(F.explode(days(F.lit(start), F.lit(end))).alias("day"))


def window_days(windows: DataFrame) -> DataFrame:
    """One row per day of each window (``window_start`` to ``window_end``,
    both inclusive; none when reversed), keyed ``yyyyMMdd``."""
    grid = windows.withColumn("day", F.explode(days(F.col("window_start"), F.col("window_end"))))
    return grid.withColumn("parameter_key", F.date_format("day", "yyyyMMdd"))


def entity_day_grid(companies: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every company × every day of the window, with key ``codigo_yyyyMMdd``."""
    grid = companies.select("codigo", F.explode(days(F.lit(start), F.lit(end))).alias("day"))
    return grid.withColumn("parameter_key", F.concat_ws("_", "codigo", F.date_format("day", "yyyyMMdd")))


def entity_month_grid(companies: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every company × every month touching the window, key ``codigo_yyyyMM``."""
    grid = companies.select("codigo", F.explode(months(F.lit(start), F.lit(end))).alias("month"))
    ano_mes = F.date_format("month", "yyyyMM")
    return grid.select("codigo", ano_mes.alias("ano_mes"), F.concat_ws("_", "codigo", ano_mes).alias("parameter_key"))


def distinct_entities(spark: SparkSession, company_table: DataFrame | None, fallback: list[str]) -> DataFrame:
    """Distinct non-null company codes, exactly as stored, or the ``fallback``
    codes when the table has none or could not be read (``None``)."""
    fallback_df = spark.createDataFrame([(c,) for c in fallback], "codigo string")
    if company_table is None:
        return fallback_df
    try:
        codes = company_table.where(F.col("codigo").isNotNull()).select("codigo").distinct()
    except AnalysisException:
        return fallback_df
    # The fallback rows survive only when the table has no code: a scalar
    # subquery of the same plan, so nothing is computed before it runs.
    found = codes.agg(F.count(F.lit(1))).scalar()
    return codes.unionByName(fallback_df.where(found == F.lit(0)))


def read_companies(spark: SparkSession, reader, fallback: list[str]) -> DataFrame:
    """Company codes from ``reader()`` (a function returning the Bronze
    company table), falling back when the table cannot be read."""
    try:
        table = reader()
    except AnalysisException:
        table = None
    return distinct_entities(spark, table, fallback)


def request_plan(spark: SparkSession, companies: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every planned request of the six period-sliced endpoints for a window.

    Invoices per company and day; sales orders, receivables and payables per
    day; balances per company and month touching the window; suppliers once.
    """
    parts = []
    by_company_day = companies.select("codigo", F.explode(days(F.lit(start), F.lit(end))).alias("period"))
    parts.append(
        by_company_day.select(
            F.lit(INVOICES).alias("endpoint"),
            F.concat_ws("_", "codigo", F.date_format("period", "yyyyMMdd")).alias("parameter_key"),
            F.create_map(F.lit("CodigoEmpresa"), F.col("codigo"), F.lit("DataFatura"), F.date_format("period", "dd/MM/yyyy")).alias("params"),
            "period",
            F.lit("day").alias("grain"),
        )
    )
    calendar = day_grid(spark, start, end).withColumnRenamed("day", "period")
    for endpoint, (first, last) in DAY_ENDPOINTS.items():
        text = F.date_format("period", "dd/MM/yyyy")
        parts.append(
            calendar.select(
                F.lit(endpoint).alias("endpoint"),
                F.date_format("period", "yyyyMMdd").alias("parameter_key"),
                F.create_map(F.lit(first), text, F.lit(last), text).alias("params"),
                "period",
                F.lit("day").alias("grain"),
            )
        )
    by_company_month = companies.select("codigo", F.explode(months(F.lit(start), F.lit(end))).alias("period"))
    ano_mes = F.date_format("period", "yyyyMM")
    parts.append(
        by_company_month.select(
            F.lit(BALANCES).alias("endpoint"),
            F.concat_ws("_", "codigo", ano_mes).alias("parameter_key"),
            F.create_map(
                F.lit("CodigoEmpresa"), F.col("codigo"), F.lit("AnoMes"), ano_mes, F.lit("CodigoContaContabil"), F.lit("")
            ).alias("params"),
            "period",
            F.lit("month").alias("grain"),
        )
    )
    parts.append(
        spark.range(1).select(
            F.lit(SUPPLIERS).alias("endpoint"),
            F.lit(ALL_KEY).alias("parameter_key"),
            F.create_map().cast("map<string,string>").alias("params"),
            F.lit(None).cast("date").alias("period"),
            F.lit("once").alias("grain"),
        )
    )
    plan = parts[0]
    for part in parts[1:]:
        plan = plan.unionByName(part)
    return plan


def resolve_window(requests: DataFrame, as_of: dt.date, days_back: int = 30) -> DataFrame:
    """Load window of each recorded request from its JSON parameters.

    Day endpoints read their start/end pair as d/M/yyyy; when both parse the
    window is kept as given, otherwise it is ``[as_of - days_back, as_of]``.
    Balances read ``AnoMes`` (yyyyMM) as that month, else the month of
    ``as_of``. Output: ``response_id``, ``window_start``, ``window_end``,
    ``defaulted``.
    """
    params = F.try_parse_json(F.col("request_params"))

    def param(name: str) -> Column:
        return F.try_variant_get(params, f"$['{name}']", "string")

    endpoint = F.col("endpoint")
    start = F.lit(None).cast("date")
    end = F.lit(None).cast("date")
    for name, (first, last) in DAY_ENDPOINTS.items():
        start = F.when(endpoint == name, br_date(param(first))).otherwise(start)
        end = F.when(endpoint == name, br_date(param(last))).otherwise(end)
    ano_mes = param("AnoMes")
    month = F.when(ano_mes.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(ano_mes, F.lit("01")), "yyyyMMdd"))
    is_balance = endpoint == BALANCES
    found = F.when(is_balance, month.isNotNull()).otherwise(start.isNotNull() & end.isNotNull())
    as_of_month = F.trunc(F.lit(as_of), "MM")
    window_start = F.when(is_balance, F.coalesce(month, as_of_month)).otherwise(
        F.when(found, start).otherwise(F.date_sub(F.lit(as_of), days_back))
    )
    window_end = F.when(is_balance, F.last_day(F.coalesce(month, as_of_month))).otherwise(
        F.when(found, end).otherwise(F.lit(as_of))
    )
    wanted = requests.where(endpoint.isin(*DAY_ENDPOINTS, BALANCES))
    return wanted.select("response_id", window_start.alias("window_start"), window_end.alias("window_end"), (~found).alias("defaulted"))
