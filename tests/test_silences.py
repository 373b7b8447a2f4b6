"""Silence alerts over streams that arrive in pieces. All responses are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from finlake.streaming import silences
from finlake.streaming.jobs import stream_silence_alerts
from finlake.streaming.streams import file_stream

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SCHEMA = "endpoint string, fetched_at timestamp, ok boolean, body string, response_id bigint"


def hours(n):
    return START + dt.timedelta(hours=n)


def land(spark, folder, name, *responses):
    """One file of responses (endpoint, hour, whether it succeeded)."""
    rows = [(e, hours(h), True, '{"Success":%s}' % str(good).lower(), h) for e, h, good in responses]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def alerts(df):
    since = lambda t: None if t is None else round((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600)
    return sorted((r.endpoint, since(r.last_success), since(r.resumed_at)) for r in df.collect())


def test_an_alert_needs_no_further_response(spark, tmp_path):
    """Time passes by the clock alone."""
    inbox, clock, work = (str(tmp_path / name) for name in ("api_responses.parquet", "clock", "work"))
    tick = lambda n: spark.createDataFrame([(hours(n),)], "watched_at timestamp").write.mode("append").parquet(clock)

    def run():
        watched = file_stream(spark, f"{inbox}/*", SCHEMA).select("endpoint", "fetched_at", F.lit(hours(1)).alias("watched_at"))
        ticks = spark.readStream.schema("watched_at timestamp").parquet(clock)
        changes = silences.silence_changes(watched.unionByName(ticks, allowMissingColumns=True), dt.timedelta(hours=24))
        sink = lambda batch, batch_id: silences.overwrite_batch(batch, f"{work}/changes", batch_id)
        changes.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(sink).trigger(availableNow=True).start().awaitTermination()
        return alerts(silences.silence_alerts(spark.read.schema(f"{silences.CHANGES_SCHEMA}, batch_id long").parquet(f"{work}/changes")))

    land(spark, inbox, "1", ("a", 0, True), ("b", 0, True))
    tick(0)
    assert run() == []
    tick(23)
    assert run() == []
    tick(30)
    assert run() == [("a", 0, None), ("b", 0, None)]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2), (2, 3, 1)])
def test_order_and_restarts_change_nothing(spark, tmp_path, order):
    files = {
        1: [("a", 0, True), ("a", 60, True), ("b", 5, False)],
        2: [("a", 30, True), ("a", 24, True), ("c", 10, True), ("c", 10, True)],
        3: [("a", 90, True), ("c", 30, False), ("c", 40, True)],
    }
    tables, work = str(tmp_path / "tables"), str(tmp_path / "work")
    for name in order:
        rows = [(e, hours(h), True, '{"Success":%s}' % str(good).lower(), h) for e, h, good in files[name]]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/api_responses.parquet")
        found = stream_silence_alerts(spark, tables, work, 1, until=hours(100))
    assert alerts(found) == [("a", 30, 60), ("a", 60, 90), ("c", 10, 40), ("c", 40, None)]
