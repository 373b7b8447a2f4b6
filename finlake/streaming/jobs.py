"""Stream jobs over a folder of input tables: each streams the table to the
end of what has arrived (an ``availableNow`` trigger), then returns the
sink's current result. Run them again and they pick up only new files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from finlake.session import run_folder
from finlake.sources.tables import read_table, table_path
from finlake.streaming import silences, streams

RUN_TS = dt.datetime(2026, 7, 1, 3, 0, 0, tzinfo=dt.timezone.utc)


def _source(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    schema = read_table(spark, base_dir, name).schema
    return streams.file_stream(spark, table_path(base_dir, name), schema, max_files_per_trigger)


def stream_envelope_unwrap(spark: SparkSession, base_dir: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_unwrap")
    sink = os.path.join(work, "bronze_records")
    query = streams.unwrap_stream(_source(spark, base_dir, "api_responses", max_files_per_trigger), sink, os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return spark.read.schema("response_id bigint, endpoint string, parameter_key string, position int, record string").parquet(sink)


def stream_failure_alerts(spark: SparkSession, base_dir: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_alerts")
    partials = os.path.join(work, "hourly_partials")
    query = streams.alert_stream(_source(spark, base_dir, "api_responses", max_files_per_trigger), partials, os.path.join(work, "checkpoint"))
    query.awaitTermination()
    schema = "endpoint string, window_start timestamp, responses bigint, failures bigint, batch_id long"
    return streams.failure_alerts(spark.read.schema(schema).parquet(partials))


def stream_silence_alerts(
    spark: SparkSession, base_dir: str, work: str | None = None, max_files_per_trigger: int | None = None,
    until: dt.datetime = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    work = work or run_folder(spark, "stream_silences")
    changes = os.path.join(work, "silence_changes")
    query = silences.silence_stream(_source(spark, base_dir, "api_responses", max_files_per_trigger), changes, os.path.join(work, "checkpoint"), until)
    query.awaitTermination()
    return silences.silence_alerts(spark.read.schema(f"{silences.CHANGES_SCHEMA}, batch_id long").parquet(changes))


def stream_cdc_apply(spark: SparkSession, base_dir: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_cdc")
    mirror = os.path.join(work, "customer_mirror")
    query = streams.cdc_mirror_stream(_source(spark, base_dir, "customer_cdc", max_files_per_trigger), mirror, os.path.join(work, "checkpoint"))
    query.awaitTermination()
    current = streams.read_if_exists(spark, mirror)
    if current is None:
        return spark.createDataFrame([], "codigo string, nome string, cpf_cnpj string, cidade string, uf string, email string, changed_at timestamp")
    return streams.mirror_rows(current)


def stream_incremental_load(
    spark: SparkSession, base_dir: str, work: str | None = None, max_files_per_trigger: int | None = None, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    work = work or run_folder(spark, "stream_incremental")
    data, index, ledger = (os.path.join(work, name) for name in ("bronze_records", "loaded_index", "checkpoint_ledger"))
    query = streams.incremental_stream(
        _source(spark, base_dir, "api_responses", max_files_per_trigger), data, index, ledger, os.path.join(work, "checkpoint"), run_ts
    )
    query.awaitTermination()
    return streams.loaded_records(spark, data, index)
