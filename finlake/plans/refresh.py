"""Loads that keep Bronze tables current instead of adding to them.

* ``master_data_refresh``: each master-data table holds its newest load.
* ``incremental_refresh``: the tables of period-sliced endpoints hold one fetch
  of each period; recent periods are loaded again by every run.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.json import field, value_text
from finlake.functions.values import utc_date
from finlake.operators import planning
from finlake.operators.monitoring import ERROR_TEXT_LIMIT, parsed_outcomes, period_date, response_outcomes, summarize_runs
from finlake.operators.payloads import data_records, envelope_records
from finlake.operators.schema import table_names
from finlake.operators.sinks import ensure_database, read_partitioned, write_partitioned
from finlake.plans.loads import FULL_LOAD_ENDPOINTS, LONG_COLUMNS, RUN_TS, bronze_long, bronze_table, check_collisions, endpoint_keys, land_records
from finlake.session import run_folder
from finlake.sources.tables import read_table

log = logging.getLogger(__name__)

PERIOD_ENDPOINTS = [planning.INVOICES, planning.SALES_ORDERS, planning.RECEIVABLES, planning.PAYABLES, planning.BALANCES, planning.SUPPLIERS]
PERIOD = ["endpoint", "parameter_key"]
PERIOD_TABLE_COLUMNS = ["parameter_key", "response_id", "position", "_extracted_at", "_endpoint"]
PERIOD_LEDGER_SCHEMA = "endpoint string, parameter_key string, response_id bigint, last_success timestamp, created_at timestamp"
RUN_LOG_SCHEMA = "execution_id string, endpoint string, status string, rows bigint, error_message string"
RECEIVABLE_COLUMNS = [
    "numerotitulo", "parcela", "codigoempresa", "codigocliente", "dataemissao", "datavencimento",
    "datapagamento", "valortitulo", "valorpago", "situacao", "documento",
]


def master_data_refresh(
    spark: SparkSession, responses: DataFrame, database: str, run_ts: dt.datetime, work: str, endpoints: Sequence[str] = FULL_LOAD_ENDPOINTS
) -> DataFrame:
    """Replace each endpoint's table in ``database`` by its newest load that
    has records, and return those records in long form.

    A load is one response. Rows go to a new folder, and the table is a view
    that moves there once they are written, so a failed write leaves the
    previous rows readable. ``work/run_log`` gets one row per load.
    """
    wanted = responses.where(F.col("endpoint").isin(*endpoints))
    error = F.substring(F.coalesce("error", "body", F.lit("")), 1, ERROR_TEXT_LIMIT)
    outcomes = response_outcomes(wanted).select(
        "run_id", "endpoint", "response_id", "fetched_at", F.when(F.col("failed"), "ERROR").otherwise("SUCCESS").alias("status"),
        F.col("records").alias("rows"), F.when(F.col("failed"), error).otherwise("").alias("error_message"),
    )
    outcomes.write.parquet(os.path.join(work, "outcomes"))
    outcomes = spark.read.schema(outcomes.schema).parquet(os.path.join(work, "outcomes"))
    newest = outcomes.where("rows > 0").groupBy("endpoint").agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    # One id per endpoint, so the scan below reads only those responses.
    chosen = {row.endpoint: row.response_id for row in newest.collect()}
    records = envelope_records(wanted.where(F.col("response_id").isin(*chosen.values())), ["response_id", "endpoint"])
    landed = land_records(records, os.path.join(work, "landed"))
    keys = endpoint_keys(landed)
    check_collisions(keys)
    ensure_database(spark, database, os.path.join(work, "warehouse"))
    unwritten = []
    for endpoint, response_id in chosen.items():
        folder = os.path.join(work, "tables", endpoint, str(response_id))
        try:
            bronze_table(landed.where(F.col("endpoint") == endpoint), keys.get(endpoint, []), run_ts, endpoint).write.parquet(folder)
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{endpoint}` AS SELECT * FROM parquet.`{folder}`")
        except Exception as err:
            log.exception("refresh of %s failed", endpoint)
            unwritten.append((response_id, str(err)[:ERROR_TEXT_LIMIT]))
    failures = spark.createDataFrame(unwritten, "response_id bigint, write_error string")
    failed = F.col("write_error").isNotNull()
    outcomes.join(failures, "response_id", "left").select(
        "run_id", "endpoint", "response_id", "fetched_at", F.when(failed, "ERROR").otherwise(F.col("status")).alias("status"),
        F.when(failed, 0).otherwise(F.col("rows")).alias("rows"), F.coalesce("write_error", "error_message").alias("error_message"),
    ).write.mode("append").parquet(os.path.join(work, "run_log"))
    return bronze_long(landed, ["response_id", "endpoint", "position"]).where("column_name is not null").select(*LONG_COLUMNS)


def is_recent(parameter_key: Column, fetched_at: Column, days: int) -> Column:
    """Whether a period may still have changed when it was fetched: it ended at
    most ``days`` days earlier, or it is the list fetched whole each time."""
    first = period_date(parameter_key)
    is_month = F.length(F.substring_index(parameter_key, "_", -1)) == 6
    end = F.when(is_month, F.last_day(first)).otherwise(first)
    return (parameter_key == planning.ALL_KEY) | F.coalesce(end >= F.date_sub(utc_date(fetched_at), days), F.lit(False))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def fetches_to_load(fetches: DataFrame, ledger: DataFrame) -> DataFrame:
    """The successful ``fetches`` that load their period: those of recent
    periods, and the first of a period that the ledger does not hold. Fetches
    no newer than the last one loaded are done already."""
    order = F.struct("fetched_at", "response_id")
    last = ledger.groupBy(*PERIOD).agg(F.max(F.struct(F.col("last_success").alias("fetched_at"), "response_id")).alias("last"))
    first = fetches.groupBy(*PERIOD).agg(F.min_by("response_id", order).alias("first_id"))
    judged = fetches.join(first, PERIOD).join(last, PERIOD, "left")
    newer = F.col("last").isNull() | (order > F.col("last"))
    return judged.where(newer & (F.col("recent") | (F.col("last").isNull() & (F.col("response_id") == F.col("first_id"))))).select(*fetches.columns)


def incremental_refresh(spark: SparkSession, responses: DataFrame, base: str, run_ts: dt.datetime, work: str, recent_days: int = 30) -> None:
    """Bring the Bronze tables under ``base`` up to date with newly fetched
    responses of the period-sliced endpoints.

    Each endpoint has one wide table of text columns, partitioned by period.
    Loading a period replaces its partition; a period without records keeps one
    row without a position. Failed fetches change nothing. The tables are
    written first, then ``base/run_log`` and last ``base/ledger``, so running
    the same responses again after a stop at any point completes the load and
    repeats nothing. A missing and an empty period key are the same period.
    """
    wanted = responses.where(F.col("endpoint").isin(*PERIOD_ENDPOINTS)).withColumn("parameter_key", F.coalesce("parameter_key", F.lit("")))
    has_data = field(F.col("payload"), "Data").isNotNull()
    outcomes = parsed_outcomes(wanted).select(
        "run_id", *PERIOD, "response_id", "fetched_at", (F.col("failed") | ~has_data).alias("failed"), "records",
        F.substring("body", 1, ERROR_TEXT_LIMIT).alias("body"), "error", "payload",
    )
    outcomes.write.parquet(os.path.join(work, "outcomes"))
    landed = spark.read.schema(outcomes.schema).parquet(os.path.join(work, "outcomes"))

    recent = is_recent(F.col("parameter_key"), F.col("fetched_at"), recent_days).alias("recent")
    fetches = landed.where("not failed").select(*PERIOD, "response_id", "fetched_at", recent)
    fetches_to_load(fetches, read_or_empty(spark, os.path.join(base, "ledger"), PERIOD_LEDGER_SCHEMA)).write.parquet(os.path.join(work, "loads"))
    loads = spark.read.schema(fetches.schema).parquet(os.path.join(work, "loads"))

    current = loads.groupBy(*PERIOD).agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    contents = landed.join(current.select("response_id"), "response_id", "left_semi")
    records = contents.select("response_id", *PERIOD, "fetched_at", F.posexplode_outer(data_records(F.col("payload"))).alias("position", "record"))
    write_period_tables(land_records(records, os.path.join(work, "records")), base)

    logged = read_or_empty(spark, os.path.join(base, "run_log"), RUN_LOG_SCHEMA).select("execution_id", "endpoint")
    new_log = summarize_runs(landed).join(logged, ["execution_id", "endpoint"], "left_anti")
    new_log.write.mode("append").parquet(os.path.join(base, "run_log"))
    entries = loads.select(*PERIOD, "response_id", F.col("fetched_at").alias("last_success"), F.lit(run_ts).cast("timestamp").alias("created_at"))
    entries.write.mode("append").parquet(os.path.join(base, "ledger"))


def write_period_tables(records: DataFrame, base: str) -> None:
    """Replace the periods of ``records`` in each endpoint's table."""
    keys = endpoint_keys(records)
    check_collisions(keys)
    for endpoint in PERIOD_ENDPOINTS:
        names = keys.get(endpoint, [])
        columns = table_names(names, PERIOD_TABLE_COLUMNS)
        values = [value_text(field(F.col("record"), k)).alias(n) for k, n in zip(names, columns)]
        audit = [F.col("fetched_at").alias("_extracted_at"), F.col("endpoint").alias("_endpoint")]
        rows = records.where(F.col("endpoint") == endpoint).select("parameter_key", "response_id", "position", *values, *audit)
        write_partitioned(rows, os.path.join(base, endpoint), ["parameter_key"])


def read_period_table(spark: SparkSession, base: str, endpoint: str, columns: Sequence[str]) -> DataFrame:
    """The records of one endpoint's table with the given record columns."""
    values = ", ".join(f"`{c}` string" for c in columns)
    schema = f"response_id bigint, position int, {values}, _extracted_at timestamp, _endpoint string, parameter_key string"
    rows = read_partitioned(spark, os.path.join(base, endpoint), schema).where("position is not null")
    return rows.select("parameter_key", "response_id", "position", *columns, "_extracted_at", "_endpoint")


def master_data_refresh_job(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    work = run_folder(spark, "master_data")
    database = f"master_{os.path.basename(work).replace('-', '_')}"
    rows = master_data_refresh(spark, read_table(spark, base_dir, "api_responses"), database, run_ts, work)
    return rows.select("endpoint", "response_id", "position", "column_name", "value")


def incremental_refresh_job(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Refresh the tables from all landed responses; returns the receivables."""
    work = run_folder(spark, "incremental_refresh")
    base = os.path.join(work, "bronze")
    incremental_refresh(spark, read_table(spark, base_dir, "api_responses"), base, run_ts, work)
    return read_period_table(spark, base, planning.RECEIVABLES, RECEIVABLE_COLUMNS)
