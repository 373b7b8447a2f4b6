"""Structured Streaming versions of the loader's steps.

Every query keeps its progress in a checkpoint folder and writes in a way
that replaying a micro-batch after a failure changes nothing: the file sink
commits each batch once, and ``foreachBatch`` sinks overwrite the partition
of their own batch id (or merge by maximum), so restarts neither lose nor
repeat data.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finlake.operators.customers import CDC_COLUMNS
from finlake.operators.payloads import data_records, envelope_records, latest_per_key, record_json, with_payload


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table. ``path`` is a folder of files or
    a single file, which is then watched inside its folder by name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing
    what an earlier attempt of the same batch wrote."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Envelope unwrap -------------------------------------------------------------


def unwrap_stream(responses: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the records of newly landed responses to a Parquet sink."""
    records = record_json(envelope_records(responses, ["response_id", "endpoint", "parameter_key"]))
    writer = records.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Failure alerts --------------------------------------------------------------


def hourly_failure_counts(responses: DataFrame) -> DataFrame:
    """Responses and failures per endpoint and UTC hour of ``fetched_at``."""
    parsed = with_payload(responses)
    hour = F.window("fetched_at", "1 hour").start.alias("window_start")
    return parsed.groupBy("endpoint", hour).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("succeeded")).alias("failures")
    )


def alert_stream(responses: DataFrame, partials_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count each micro-batch per endpoint and hour into its own partition.

    No state is kept between batches and nothing is dropped for lateness:
    a late response adds to its hour's total when the partials are summed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(hourly_failure_counts(batch), partials_path, batch_id)

    writer = responses.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def failure_alerts(partials: DataFrame, min_failures: int = 3, min_share: float = 0.5) -> DataFrame:
    """Hourly totals from the partial counts, flagging hours with at least
    ``min_failures`` failures making up at least ``min_share`` of responses."""
    totals = partials.groupBy("endpoint", "window_start").agg(
        F.sum("responses").cast("bigint").alias("responses"), F.sum("failures").cast("bigint").alias("failures")
    )
    alert = (F.col("failures") >= min_failures) & (F.col("failures") >= F.col("responses") * F.lit(min_share))
    return totals.withColumn("alert", alert)


# Customer mirror -------------------------------------------------------------


MIRROR_ORDER = ["changed_at", "change_seq"]
MIRROR_COLUMNS = ["op", "change_seq", *CDC_COLUMNS[1:]]


def cdc_mirror_stream(changes: DataFrame, mirror_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each micro-batch of change events to the mirror.

    A batch leaves the winning event of each code (largest change time, then
    sequence) in its own partition, deletes included as tombstones so a late
    older event cannot bring a code back. Nothing written earlier is touched,
    so a stop at any point loses nothing; :func:`mirror_rows` reduces the
    partitions to the current rows.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        events = batch.withColumn("op", F.upper(F.trim("op")))
        overwrite_batch(latest_per_key(events, ["codigo"], MIRROR_ORDER, MIRROR_COLUMNS), mirror_path, batch_id)

    writer = changes.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def mirror_rows(mirror: DataFrame) -> DataFrame:
    """The current customer rows of a mirror: tombstones left out."""
    latest = latest_per_key(mirror, ["codigo"], MIRROR_ORDER, MIRROR_COLUMNS)
    return latest.where(F.col("op") != F.lit("D")).select(*CDC_COLUMNS)


# Incremental load ------------------------------------------------------------


def incremental_stream(
    responses: DataFrame, data_path: str, index_path: str, ledger_path: str, checkpoint: str, run_ts: dt.datetime, trigger: dict | None = None
) -> StreamingQuery:
    """Load each period's first successful response as responses arrive.

    Per micro-batch: the earliest successful response of each key is
    compared with the one already loaded (the index); winners' records are
    written first, then the index and one ledger row per key not loaded
    before. Each write replaces its batch's own partition and is compared with
    earlier batches only, so a batch replayed after a stop at any point loses
    and repeats nothing. A response that arrives late but was fetched earlier than the
    loaded one replaces it in :func:`loaded_records`.
    """
    spark = responses.sparkSession
    order = F.struct("fetched_at", "response_id")

    def load(batch: DataFrame, batch_id: int) -> None:
        ok = with_payload(batch.where(F.col("parameter_key").isNotNull() & F.col("ok")))
        first = ok.groupBy("endpoint", "parameter_key").agg(F.min(F.when(F.col("succeeded"), order)).alias("_first")).where(F.col("_first").isNotNull())
        index = read_if_exists(spark, index_path)
        if index is None:
            first = first.withColumn("is_new", F.lit(True))
        else:
            known = index.where(F.col("batch_id") < batch_id).groupBy("endpoint", "parameter_key").agg(F.min(F.struct("fetched_at", "response_id")).alias("_known"))
            first = first.join(known, ["endpoint", "parameter_key"], "left").where(
                F.col("_known").isNull() | (F.col("_first") < F.col("_known"))
            ).withColumn("is_new", F.col("_known").isNull())
        winners = first.select("endpoint", "parameter_key", "is_new", F.col("_first.fetched_at").alias("fetched_at"), F.col("_first.response_id").alias("response_id"))
        winners = winners.checkpoint()
        records = ok.join(winners.select("response_id"), "response_id").select(
            "endpoint", "parameter_key", "response_id", F.posexplode(data_records(F.col("payload"))).alias("position", "record")
        )
        overwrite_batch(record_json(records), data_path, batch_id)
        overwrite_batch(winners.drop("is_new"), index_path, batch_id)
        ts = F.lit(run_ts).cast("timestamp")
        entries = winners.where("is_new").select("endpoint", "parameter_key", F.col("parameter_key").alias("last_value"), ts.alias("last_success"), ts.alias("created_at"))
        overwrite_batch(entries, ledger_path, batch_id)

    writer = responses.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def loaded_records(spark: SparkSession, data_path: str, index_path: str) -> DataFrame:
    """Records of the loaded response of each key: the earliest successful
    one seen so far."""
    data = read_if_exists(spark, data_path)
    index = read_if_exists(spark, index_path)
    if data is None or index is None:
        return spark.createDataFrame([], "endpoint string, parameter_key string, response_id bigint, position int, record string")
    winners = index.groupBy("endpoint", "parameter_key").agg(F.min(F.struct("fetched_at", "response_id")).alias("_w"))
    chosen = winners.select(F.col("_w.response_id").alias("response_id"))
    return data.join(chosen, "response_id").select("endpoint", "parameter_key", "response_id", "position", "record")
