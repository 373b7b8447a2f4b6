"""Loader operations: planning requests, the checkpoint ledger, run logs and
the Bronze views of landed responses."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators import customers, ledger, monitoring, planning, sales, titles
from finlake.functions.json import field, scalar_text
from finlake.operators.descriptors import declared_checks as check_declared
from finlake.operators.descriptors import publish_table
from finlake.operators.payloads import (
    data_records,
    envelope_records,
    union_keys,
    widened_long,
    fallback_envelope_records,
    record_json,
    union_batches as union_by_name,
)
from finlake.operators.silver import dedup_keep_first as keep_first
from finlake.operators.sinks import archive_raw, expired_partitions
from finlake.operators.store import read_responses, store_responses
from finlake.session import run_folder
from finlake.sources.tables import read_table

UTC = dt.timezone.utc
# What each published table promises, kept with it in the lake.
DESCRIPTOR_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "descriptors")
# Company codes planned when the Bronze company table has none.
FALLBACK_COMPANIES = ["0001", "1001", "1002"]
WINDOW = (dt.date(2026, 5, 1), dt.date(2026, 6, 30))
HISTORY = (dt.date(2025, 1, 1), dt.date(2026, 6, 30))
RUN_TS = dt.datetime(2026, 7, 1, 3, 0, 0, tzinfo=UTC)


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def companies(spark: SparkSession, base_dir: str, fallback: list[str] = FALLBACK_COMPANIES) -> DataFrame:
    return planning.read_companies(spark, lambda: read_table(spark, base_dir, "company_bronze"), fallback)


def distinct_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company codes to plan for, or the fallback list."""
    return companies(spark, base_dir)


def entity_day_grid(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2026, 6, 1), end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return planning.entity_day_grid(companies(spark, base_dir, []), start, end)


def entity_month_grid(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 11, 30), end: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    return planning.entity_month_grid(companies(spark, base_dir, []), start, end)


def request_params(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2026, 6, 1), end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    plan = planning.request_plan(spark, companies(spark, base_dir, []), start, end)
    return plan.select("endpoint", "parameter_key", "params")


def resolve_window(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return planning.resolve_window(_responses(spark, base_dir), as_of)


def day_grid(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Day-level requests of each recorded day-sliced request: its resolved
    load window expanded into one request per day."""
    responses = _responses(spark, base_dir).where(F.col("endpoint").isin(*planning.DAY_ENDPOINTS))
    windows = planning.resolve_window(responses, as_of).join(responses.select("response_id", "endpoint"), "response_id")
    return planning.window_days(windows).select("response_id", "endpoint", "day", "parameter_key")


def latest_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.latest_checkpoint(read_table(spark, base_dir, "checkpoint_ledger"))


def pending_periods(spark: SparkSession, base_dir: str, start: dt.date = WINDOW[0], end: dt.date = WINDOW[1]) -> DataFrame:
    plan = planning.request_plan(spark, companies(spark, base_dir, []), start, end)
    return ledger.pending_periods(plan, read_table(spark, base_dir, "checkpoint_ledger")).select("endpoint", "parameter_key")


def reopen_recent_periods(
    spark: SparkSession, base_dir: str, start: dt.date = WINDOW[0], end: dt.date = WINDOW[1], as_of: dt.date = dt.date(2026, 6, 30), reopen_days: int = 3
) -> DataFrame:
    plan = planning.request_plan(spark, companies(spark, base_dir, []), start, end)
    chosen = ledger.reopen_recent_periods(plan, read_table(spark, base_dir, "checkpoint_ledger"), as_of, reopen_days)
    return chosen.select("endpoint", "parameter_key", "reopened")


def ledger_backfill_gaps(spark: SparkSession, base_dir: str, start: dt.date = HISTORY[0], end: dt.date = HISTORY[1]) -> DataFrame:
    plan = planning.request_plan(spark, companies(spark, base_dir, []), start, end)
    return ledger.ledger_backfill_gaps(plan, read_table(spark, base_dir, "checkpoint_ledger"))


def ledger_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.ledger_orphans(read_table(spark, base_dir, "checkpoint_ledger"), _responses(spark, base_dir))


def ledger_commit(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS, ledger_path: str | None = None) -> DataFrame:
    """Commit the finished periods of the landed responses, treated as one
    run, in one append; returns the ledger read back."""
    path = ledger_path or os.path.join(run_folder(spark, "ledger"), "checkpoint_ledger")
    entries = ledger.ledger_entries(ledger.finished_keys(_responses(spark, base_dir)), run_ts)
    ledger.commit_ledger(spark, entries, path)
    return ledger.read_ledger(spark, path)


def run_log(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS, log_path: str | None = None) -> DataFrame:
    """Derive the run log, append it with a ``created_at_utc`` stamp and
    return the rows of this append."""
    path = log_path or os.path.join(run_folder(spark, "forge"), "run_log")
    rows = monitoring.run_log(_responses(spark, base_dir))
    stamp = run_ts.astimezone(UTC).replace(tzinfo=None).isoformat()
    rows.withColumn("created_at_utc", F.lit(stamp)).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("created_at_utc") == stamp).drop("created_at_utc")


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.row_counts(_responses(spark, base_dir))


def run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.run_audit(_responses(spark, base_dir))


def job_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.job_health(read_table(spark, base_dir, "job_log"))


def pipeline_health_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.table_health(read_table(spark, base_dir, "job_log"))


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.load_reconciliation(_responses(spark, base_dir))


def freshness_check(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=UTC), sla_hours: float = 24.0) -> DataFrame:
    return monitoring.freshness_check(_responses(spark, base_dir), as_of, sla_hours)


def declared_checks(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=UTC)) -> DataFrame:
    """Publish three lakehouse tables with their descriptors and check them."""
    lake = os.path.join(run_folder(spark, "lake"), "tables")
    responses = _responses(spark, base_dir)
    tables = {
        "slv_fin_clientes": customers.silver_customers(responses),
        "slv_fin_titulos_receber": titles.silver_titles(responses),
        "gld_fin_kpi_vendas": sales.gold_sales_kpi(responses),
    }
    for name, rows in tables.items():
        with open(os.path.join(DESCRIPTOR_DIR, f"{name}.json"), encoding="utf-8") as file:
            publish_table(rows, lake, name, json.load(file))
    return check_declared(spark, lake, responses, as_of)


def response_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.response_error_summary(_responses(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.late_arrivals(_responses(spark, base_dir))


def quarantine_bad_responses(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Validate landed responses: write the unusable ones, body and error
    included, to the quarantine table, unwrap only the loadable ones into
    Bronze records, and return the quarantined rows with their reasons.

    Responses are parsed and classified once and landed; both outputs are
    read from that copy.
    """
    work = work or run_folder(spark, "quarantine")
    classified = monitoring.classify_for_quarantine(_responses(spark, base_dir))
    classified.write.mode("overwrite").parquet(os.path.join(work, "classified"))
    landed = spark.read.parquet(os.path.join(work, "classified"))
    quarantine_path = os.path.join(work, "api_responses_quarantine")
    landed.where(F.col("reason").isNotNull()).drop("payload").write.mode("append").parquet(quarantine_path)
    loadable = landed.select(
        "response_id", "endpoint", "parameter_key", "fetched_at",
        F.posexplode(F.when(F.col("reason").isNull(), data_records(F.col("payload")))).alias("position", "record"),
    )
    loadable.write.mode("overwrite").parquet(os.path.join(work, "bronze_records"))
    return spark.read.parquet(quarantine_path).select("response_id", "endpoint", "parameter_key", "reason")


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.schema_drift_report(_responses(spark, base_dir))


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.normalize_column_names(_responses(spark, base_dir))


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first request per endpoint and period key in fetch order."""
    return keep_first(_responses(spark, base_dir), ["endpoint", "parameter_key"], ["fetched_at", "response_id"], ["response_id", "fetched_at"])


def envelope_unwrap(spark: SparkSession, base_dir: str) -> DataFrame:
    records = envelope_records(_responses(spark, base_dir), ["response_id", "endpoint", "parameter_key"])
    return record_json(records)


def envelope_unwrap_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    records = fallback_envelope_records(_responses(spark, base_dir), ["response_id", "endpoint"])
    return record_json(records)


def records_to_strings(spark: SparkSession, base_dir: str, endpoint: str = "titulos_receber") -> DataFrame:
    """Ragged records widened to the union of their keys, every value as
    text, in long form: one row per record and key of the union, null where
    the record lacks the key."""
    records = envelope_records(_responses(spark, base_dir).where(F.col("endpoint") == endpoint), ["response_id"])
    keys = union_keys(records)
    return widened_long(records, keys, ["response_id", "position"])


def union_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze companies plus company records of landed responses, by name."""
    bronze = read_table(spark, base_dir, "company_bronze")
    records = envelope_records(_responses(spark, base_dir).where(F.col("endpoint") == "consultar_empresa"), ["response_id"])
    landed = records.select(*[scalar_text(field(F.col("record"), key)).alias(key.lower()) for key in ("Codigo", "Nome", "CNPJ", "UF")])
    return union_by_name(bronze, landed)


def unusual_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.unusual_runs(read_table(spark, base_dir, "job_log"))


def response_store(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store the landed responses, each distinct body once, and read them back."""
    store = store or os.path.join(run_folder(spark, "response_store"), "store")
    store_responses(_responses(spark, base_dir), store)
    return read_responses(spark, store)


def raw_archive(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 8, 15), archive_path: str | None = None) -> DataFrame:
    """Archive every landed response by ingest date and report the expired
    partitions; nothing is deleted."""
    path = archive_path or os.path.join(run_folder(spark, "archive"), "api_responses_raw")
    responses = _responses(spark, base_dir)
    archive_raw(responses, path)
    archived = spark.read.schema(responses.schema.add("ingest_date", "date")).parquet(path)
    return expired_partitions(archived, as_of)
