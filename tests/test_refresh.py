"""Refreshed Bronze tables over successive runs and after a stop. All bodies
here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from finlake.plans import refresh
from tests.test_dirty_input import RUN_TS, SCHEMA


def fetches(spark, *rows):
    """Fetches of receivables: (id, period, day of May 2026, body)."""
    full = [
        (i, f"run{day}", "titulos_receber", key, None, dt.datetime(2026, 5, day, 12), 200, 1, body is not None, body, None if body else "timed out")
        for i, key, day, body in rows
    ]
    return spark.createDataFrame(full, SCHEMA)


def title(number: str) -> str:
    return f'{{"Data":[{{"NumeroTitulo":"{number}"}}]}}'


FIRST = [(1, "20260501", 2, title("a")), (2, "20260101", 2, title("b")), (3, "20260430", 2, title("c"))]
SECOND = [
    (4, "20260501", 9, title("a2")),  # recent: replaces the period
    (5, "20260101", 9, title("b2")),  # loaded and old: stays
    (6, "20260430", 9, '{"Data":[]}'),  # recent and now empty
    (7, "20260502", 9, None),  # failed: stays out
]


def run(spark, folder, work, rows):
    refresh.incremental_refresh(spark, fetches(spark, *rows), str(folder / "bronze"), RUN_TS, str(folder / work))


def state(spark, folder):
    base = str(folder / "bronze")
    rows = refresh.read_period_table(spark, base, "titulos_receber", ["numerotitulo"]).collect()
    ledger = spark.read.parquet(os.path.join(base, "ledger")).collect()
    log = spark.read.parquet(os.path.join(base, "run_log")).collect()
    return (
        sorted((r.parameter_key, r.numerotitulo) for r in rows),
        sorted(r.response_id for r in ledger),
        sorted((r.execution_id, r.status, r.rows, r.error_message) for r in log),
    )


EXPECTED = (
    [("20260101", "b"), ("20260501", "a2")],
    [1, 2, 3, 4, 6],
    [("run2", "SUCCESS", 3, ""), ("run9", "ERROR", 2, "timed out")],
)


def test_successive_runs_replace_recent_periods(spark, tmp_path):
    run(spark, tmp_path, "one", FIRST)
    run(spark, tmp_path, "two", SECOND)
    assert state(spark, tmp_path) == EXPECTED
    run(spark, tmp_path, "again", SECOND)
    assert state(spark, tmp_path) == EXPECTED


@pytest.mark.parametrize("stopped_step", ["write_period_tables", "summarize_runs"])
def test_a_stopped_run_is_completed_by_the_next(spark, tmp_path, monkeypatch, stopped_step):
    run(spark, tmp_path, "one", FIRST)
    step = getattr(refresh, stopped_step)

    def write_then_stop(*args):
        step(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, stopped_step, write_then_stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run(spark, tmp_path, "two", SECOND)
    run(spark, tmp_path, "again", SECOND)
    assert state(spark, tmp_path) == EXPECTED


def test_a_failed_write_keeps_the_previous_master_table(spark, tmp_path, monkeypatch):
    def load(i, body):
        row = (i, "r", "tipo_operacao", None, None, dt.datetime(2026, 5, i, 12), 200, 1, True, body, None)
        refresh.master_data_refresh(spark, spark.createDataFrame([row], SCHEMA), "master_kept", RUN_TS, str(tmp_path / str(i)), ["tipo_operacao"])

    def fail(*args):
        raise RuntimeError("disk full")

    load(1, '{"Data":[{"Codigo":"1"}]}')
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "bronze_table", fail)
        load(2, '{"Data":[{"Codigo":"2"}]}')
    assert [r.codigo for r in spark.table("master_kept.tipo_operacao").collect()] == ["1"]
    log = spark.read.parquet(str(tmp_path / "2" / "run_log")).first()
    assert (log.status, log.rows, log.error_message) == ("ERROR", 0, "disk full")
    load(3, '{"Data":[{"Codigo":"3"},{"Codigo":"3"}]}')
    assert [r.codigo for r in spark.table("master_kept.tipo_operacao").collect()] == ["3", "3"]
