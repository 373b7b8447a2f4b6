"""Summaries and stores that grow over successive runs. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from finlake.operators import drift, monitoring, store
from finlake.plans import database
from tests import bruteforce as R

NOON = dt.datetime(2026, 5, 4, 12)


def share(values, x):
    return bisect_right(values, x) / len(values)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_drift_is_close_to_the_exact_distance(spark, request, tables):
    base = request.getfixturevalue(tables)
    loads, previous = {}, None
    for row in R.load(base, "invoice_extract"):
        value = row["valorFatura"]
        plain = isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value)
        loads.setdefault(row["dataExtracao"].strftime("%Y-%m"), []).append(float(value) if plain else None)
    got = {r["load"]: r for r in database.load_drift(spark, base).collect()}
    assert got.keys() == loads.keys()
    for load in sorted(loads):
        row, values = got[load], sorted(v for v in loads[load] if v is not None)
        assert (row["rows"], row["unusable"], row["previous_load"]) == (len(loads[load]), len(loads[load]) - len(values), previous and previous[0])
        if previous and values:
            exact = max(abs(share(values, x) - share(previous[1], x)) for x in {*values, *previous[1]})
            assert abs(row["distance"] - exact) <= 0.02
            assert row["drifted"] == (row["distance"] > 0.1)
        else:
            assert row["distance"] is None and not row["drifted"]
        previous = (load, values) if values else previous


def test_parts_of_a_load_merge_and_repeated_runs_replace(spark, tmp_path):
    def extract(days, low):
        rows = spark.range(4000).select(F.lit(NOON).alias("dataExtracao"), (F.col("id") % 1000 + low).cast("string").alias("valorFatura"))
        return rows.withColumn("dataExtracao", F.col("dataExtracao") + F.lit(dt.timedelta(days=days)))

    path = str(tmp_path / "summaries")
    for run, days, low in [("1", 0, 0), ("2", 1, 1000), ("2", 1, 1000), ("3", 31, 1000)]:
        drift.store_summaries(extract(days, low), path, run)
    first, second = drift.load_drift(drift.read_summaries(spark, path)).orderBy("load").collect()
    assert (first["rows"], second["rows"], second["previous_load"], second["drifted"]) == (8000, 4000, "2026-05", True)
    assert abs(second["distance"] - 0.5) < 0.02


def test_one_extreme_run_hides_no_other(spark):
    def listed(extreme):
        sizes = [100, 101, 99, 100, 102, 98, 300, extreme]
        rows = [(str(i), str(i), "job", "SUCCESS", n, NOON + dt.timedelta(weeks=i)) for i, n in enumerate(sizes)]
        log = spark.createDataFrame(rows, "log_id string, run_id string, job_name string, status string, rows_processed bigint, started_at timestamp")
        return {r["run_id"]: (r["typical_rows"], r["spread"]) for r in monitoring.unusual_runs(log).collect()}

    assert listed(500) == listed(10**12) == {"6": (100.5, 1.5), "7": (100.5, 1.5)}


def responses(spark, *bodies, first=0):
    rows = [(i, NOON + dt.timedelta(hours=i), body) for i, body in enumerate(bodies, first)]
    return spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp, body string")


def test_the_store_keeps_bodies_once_and_survives_a_stop(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    store.store_responses(responses(spark, "a", "b", None, "", "a"), path)
    later = responses(spark, "b", "ç", "A", first=5)
    # Stopped after the bodies, before the responses that hold them.
    with monkeypatch.context() as patch:
        patch.setattr(store, "RESPONSES", "no schema")
        with pytest.raises(Exception):
            store.store_responses(later, path)
    for _ in range(2):
        store.store_responses(later, path)
    got = [(r.body, r.added_bytes) for r in store.read_responses(spark, path).orderBy("response_id").collect()]
    assert got == [("a", 1), ("b", 1), (None, 0), ("", 0), ("a", 0), ("b", 0), ("ç", 2), ("A", 1)]
    assert spark.read.parquet(os.path.join(path, "bodies")).count() == 5
