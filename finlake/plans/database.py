"""Jobs over the operational database extracts: the raw invoice extract and
the sales-opportunity phases."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import billing, drift, opportunities
from finlake.operators.schema import cast_to_schema as cast_declared
from finlake.operators.schema import database_audit
from finlake.session import run_folder
from finlake.sources.tables import read_table


def _extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_extract")


def _phases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "opportunity_phase")


def monthly_billing_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.monthly_billing_by_client(_extract(spark, base_dir))


def top_clients_by_billing(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return billing.top_clients_by_billing(_extract(spark, base_dir), k)


def invoice_extract_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.invoice_extract_duplicates(_extract(spark, base_dir))


def extract_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.extract_batch_summary(_extract(spark, base_dir))


def approx_distinct_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.approx_distinct_clients(_extract(spark, base_dir))


def approx_billing_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.approx_billing_quantiles(_extract(spark, base_dir))


def approx_top_clients(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    return billing.approx_top_clients(_extract(spark, base_dir), share)


def quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.quality_checks(billing.typed_snapshot(_extract(spark, base_dir)))


def snapshot_cast_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.snapshot_cast_rejects(_extract(spark, base_dir))


def load_drift(spark: SparkSession, base_dir: str, summaries: str | None = None, run: str = "all") -> DataFrame:
    """Monthly invoice loads whose amounts are distributed differently from the
    load before. With a folder of ``summaries`` from earlier runs, the extract
    needs to hold only the rows of this ``run``."""
    summaries = summaries or os.path.join(run_folder(spark, "load_drift"), "summaries")
    drift.store_summaries(_extract(spark, base_dir), summaries, run)
    return drift.load_drift(drift.read_summaries(spark, summaries))


def preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw invoices by id."""
    return billing.preview(_extract(spark, base_dir), ["idFaturaBruta"], n)


# Declared types of the invoice recordset as the snapshot job receives them:
# column name and SQL type name, exactly as written in the recordset.
INVOICE_DECLARED_TYPES = {
    "idFaturaBruta": " bigint ",
    "valorFatura": "decimal(12, 2)",
    "dataVencimento": "DATETIME",
    "mesReferencia": "INT",
    "situacao": "varchar(50)",
    "num_fatura": "TEXT",
    "idCliente": "DECIMAL",
    "colunaAusente": "DATE",
}


def cast_to_schema(spark: SparkSession, base_dir: str, declared: dict[str, str] | None = None) -> DataFrame:
    """The invoice extract with its declared columns cast leniently."""
    return cast_declared(_extract(spark, base_dir), declared or INVOICE_DECLARED_TYPES)


def audit_columns(
    spark: SparkSession,
    base_dir: str,
    run_ts: dt.datetime = dt.datetime(2026, 7, 1, 3, 0, 0, tzinfo=dt.timezone.utc),
    source_system: str = "mysql_erp",
    process_id: str = "run-0001",
) -> DataFrame:
    """Opportunity phases with the snapshot's lineage columns."""
    return database_audit(_phases(spark, base_dir), run_ts, source_system, process_id)


def opportunity_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return opportunities.opportunity_funnel(spark, _phases(spark, base_dir))


def lead_current_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    return opportunities.lead_current_phase(_phases(spark, base_dir))


def phase_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return opportunities.phase_durations(_phases(spark, base_dir))


def opportunity_phase_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return opportunities.opportunity_phase_overlaps(_phases(spark, base_dir))


def duplicate_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return opportunities.duplicate_leads(_phases(spark, base_dir))
