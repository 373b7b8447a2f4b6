"""Gold and Silver finance jobs over the landed API responses.

Each job takes the folder holding the input tables and returns its result
as a DataFrame; business parameters (dates, thresholds) are keyword
arguments with the values the finance team reports on.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators import accounting, customers, models, sales, similarity, statements, titles
from finlake.operators.silver import company_dimension, conform
from finlake.operators.sinks import parquet_snapshot
from finlake.session import run_folder
from finlake.sources.tables import read_table


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def sales_kpi_checks(kpi: DataFrame) -> DataFrame:
    """Data tests of the sales KPI: ``data_ref`` not null and
    ``receita_total`` not negative, with violation counts."""
    counts = kpi.agg(
        F.count_if(F.col("data_ref").isNull()).alias("not_null_data_ref"),
        F.count_if(F.col("receita_total") < 0).alias("non_negative_receita_total"),
    )
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations")) for c in counts.columns])).alias("c")
    ).select("c.*")


def gold_sales_kpi(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Daily revenue and sales count, written as the Gold table
    ``gld_fin_kpi_vendas``. The new rows are checked first; if a check fails,
    the job stops and the table stays as it was."""
    work = run_folder(spark, "gold")
    candidate = os.path.join(work, "candidate")
    sales.gold_sales_kpi(_responses(spark, base_dir)).write.parquet(candidate)
    kpi = spark.read.parquet(candidate)
    failed = [f"{row.check_name} ({row.violations} rows)" for row in sales_kpi_checks(kpi).where("violations > 0").collect()]
    if failed:
        raise ValueError(f"gld_fin_kpi_vendas not published, failed checks: {', '.join(failed)}")
    path = target or os.path.join(work, "gld_fin_kpi_vendas")
    return parquet_snapshot(kpi, path)


def gold_totals_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.gold_totals_by_region(_responses(spark, base_dir), read_table(spark, base_dir, "state_region"))


def sales_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_by_product(_responses(spark, base_dir))


def silver_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver receivables: latest typed version per business key."""
    return titles.silver_titles(_responses(spark, base_dir), titles.RECEIVABLES)


def gold_collections_summary(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return titles.gold_collections_summary(titles.silver_titles(_responses(spark, base_dir)), as_of)


def receivables_aging(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return titles.receivables_aging(titles.silver_titles(_responses(spark, base_dir)), as_of)


def payables_due_schedule(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    return titles.payables_due_schedule(titles.silver_titles(_responses(spark, base_dir), titles.PAYABLES), as_of)


def cash_flow_projection(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    responses = _responses(spark, base_dir)
    return titles.cash_flow_projection(
        spark, titles.silver_titles(responses, titles.RECEIVABLES), titles.silver_titles(responses, titles.PAYABLES), as_of
    )


def customer_days_to_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.customer_days_to_pay(titles.silver_titles(_responses(spark, base_dir)))


def customer_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charges and payments of every customer with the running balance. The
    entries are written once; balances before each day and the rows themselves
    read that copy."""
    path = os.path.join(run_folder(spark, "statement"), "entries")
    statements.statement_entries(titles.silver_titles(_responses(spark, base_dir))).write.parquet(path)
    return statements.customer_statement(spark.read.parquet(path))


def payment_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which payment of a customer settled which charge, oldest first."""
    return statements.payment_allocation(statements.statement_entries(titles.silver_titles(_responses(spark, base_dir))))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.customer_retention(_responses(spark, base_dir))


def similar_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customers of the change feed with similar names. They are written
    once, since names and registrations read them apart."""
    path = os.path.join(run_folder(spark, "similar_customers"), "customers")
    current = customers.cdc_apply(read_table(spark, base_dir, "customer_cdc")).select("codigo", "nome", "cpf_cnpj")
    current.write.parquet(path)
    return similarity.similar_customers(spark.read.schema(current.schema).parquet(path))


def order_to_cash(spark: SparkSession, base_dir: str) -> DataFrame:
    return statements.order_to_cash(_responses(spark, base_dir))


def supplier_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = _responses(spark, base_dir)
    return titles.supplier_spend(titles.silver_titles(responses, titles.PAYABLES), titles.supplier_names(responses))


def trial_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounting.trial_balance(accounting.balances(_responses(spark, base_dir)))


def account_balance_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = _responses(spark, base_dir)
    return accounting.account_balance_rollup(accounting.balances(responses), accounting.chart_of_accounts(responses))


def balance_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = _responses(spark, base_dir)
    return accounting.balance_integrity_check(accounting.balances(responses), accounting.chart_of_accounts(responses))


def silver_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.silver_clean(_responses(spark, base_dir)).drop("fetched_at")


def scd1_merge(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Customer mirror merged from full loads and the change feed, written as the
    new snapshot of the mirror."""
    merged = customers.scd1_merge(_responses(spark, base_dir), read_table(spark, base_dir, "customer_cdc"))
    path = target or os.path.join(run_folder(spark, "silver"), "slv_fin_clientes_scd1")
    return parquet_snapshot(merged, path)


def scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.scd2_history(read_table(spark, base_dir, "customer_cdc"))


def cdc_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.cdc_apply(read_table(spark, base_dir, "customer_cdc"))


def customer_master_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_master_conflicts(_responses(spark, base_dir), read_table(spark, base_dir, "customer_cdc"))


def reference_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver receivables conformed to the company dimension and region."""
    receivables = titles.silver_titles(_responses(spark, base_dir))
    dimension = company_dimension(read_table(spark, base_dir, "company_bronze"), read_table(spark, base_dir, "state_region"))
    return conform(receivables, dimension)


def late_payment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each open receivable is paid late. The typed titles
    are written once; training and scoring read that copy."""
    path = os.path.join(run_folder(spark, "late_payment"), "titles")
    titles.silver_titles(_responses(spark, base_dir)).write.parquet(path)
    return models.late_payment_model(spark.read.parquet(path))
