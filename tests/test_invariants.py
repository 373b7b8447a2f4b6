"""Laws the jobs must keep: reruns, crashes, batching, partitioning, plans."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from finlake.operators.sinks import append_evolve
from finlake.plans import database, finance, operations
from finlake.sources.tables import read_table
from finlake.streaming import jobs as stream_jobs
from tests import bruteforce as R
from tests.compare import compare
from tests.expected import EXPECTED

RUN_TS = dt.datetime(2026, 7, 1, 3, tzinfo=dt.timezone.utc)


@pytest.fixture
def work():
    path = tempfile.mkdtemp(prefix="finlake-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def test_append_evolve_adds_columns_and_keeps_old_rows(spark, work):
    first = spark.createDataFrame([(1, "a")], "id bigint, x string")
    second = spark.createDataFrame([(2, "b", 5)], "id bigint, x string, y int")
    append_evolve(spark, first, "evolve_db", "t", os.path.join(work, "wh"))
    append_evolve(spark, second, "evolve_db", "t", os.path.join(work, "wh"))
    rows = sorted(spark.table("evolve_db.t").collect())
    assert [tuple(r) for r in rows] == [(1, "a", None), (2, "b", 5)]
    bad = spark.createDataFrame([(3, "c", "not a number")], "id bigint, x string, y string")
    with pytest.raises(Exception):
        append_evolve(spark, bad, "evolve_db", "t", os.path.join(work, "wh"))
    assert spark.table("evolve_db.t").count() == 2
    spark.sql("DROP DATABASE evolve_db CASCADE")


def test_result_does_not_depend_on_partition_count(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(map(tuple, finance.gold_collections_summary(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = sorted(map(tuple, finance.gold_collections_summary(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many


def test_scd2_versions_never_overlap(spark, odd):
    rows = finance.scd2_history(spark, odd).collect()
    by_code = {}
    for r in rows:
        by_code.setdefault(r.codigo, []).append(r)
    for versions in by_code.values():
        versions.sort(key=lambda r: r.version)
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
        assert sum(v.is_current for v in versions) <= 1


def _split_table(spark, base, name, work, parts=5, order=None):
    """Write the table as several files, to be streamed in several batches."""
    df = read_table(spark, base, name)
    folder = os.path.join(work, name)
    ordered = df.orderBy(*(order or [df.columns[0]]))
    ordered.withColumn("_part", F.floor(F.rand(3) * parts)).repartition(parts, "_part").drop("_part").write.parquet(folder)
    return folder


def test_stream_unwrap_matches_batch_whatever_the_batching(spark, sf001, work):
    folder = _split_table(spark, sf001, "api_responses", work)
    tables = os.path.join(work, "tables")
    os.makedirs(tables)
    os.symlink(folder, os.path.join(tables, "api_responses.parquet"))
    state = os.path.join(work, "stream")
    stream_jobs.stream_envelope_unwrap(spark, tables, state, max_files_per_trigger=2)
    out = stream_jobs.stream_envelope_unwrap(spark, tables, state, max_files_per_trigger=2)
    cols, rows = EXPECTED["envelope_unwrap"](sf001)
    assert not compare(out, cols, rows)


def test_stream_cdc_mirror_ignores_arrival_order(spark, odd, work):
    cdc = read_table(spark, odd, "customer_cdc")
    folder = os.path.join(work, "customer_cdc")
    # Newest events first, so late events arrive after newer ones.
    newest_first = Window.orderBy(F.desc("changed_at"))
    cdc.withColumn("_part", F.ntile(4).over(newest_first)).repartition(4, "_part").drop("_part").write.parquet(folder)
    tables = os.path.join(work, "tables")
    os.makedirs(tables)
    os.symlink(folder, os.path.join(tables, "customer_cdc.parquet"))
    out = stream_jobs.stream_cdc_apply(spark, tables, os.path.join(work, "stream"), max_files_per_trigger=1)
    cols, rows = EXPECTED["cdc_apply"](odd)
    assert not compare(out, cols, rows)


def test_stream_incremental_load_ignores_batching(spark, odd, work):
    folder = _split_table(spark, odd, "api_responses", work, parts=4, order=[F.desc("fetched_at")])
    tables = os.path.join(work, "tables")
    os.makedirs(tables)
    os.symlink(folder, os.path.join(tables, "api_responses.parquet"))
    out = stream_jobs.stream_incremental_load(spark, tables, os.path.join(work, "stream"), max_files_per_trigger=1)
    cols, rows = EXPECTED["stream_incremental_load"](odd)
    assert not compare(out, cols, rows)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = dict(EXPECTED["approx_distinct_clients"](sf001)[1])
    got = {r.mesReferencia: r.approx_clients for r in database.approx_distinct_clients(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_are_input_values_of_close_rank(spark, odd):
    values = {}
    for r in R.load(odd, "invoice_extract"):
        v = r["valorFatura"]
        if isinstance(v, str) and R.PLAIN.fullmatch(v):
            values.setdefault(r["mesReferencia"], []).append(float(v))
    got = database.approx_billing_quantiles(spark, odd).collect()
    assert {r.mesReferencia for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.mesReferencia])
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(spark, odd):
    ex = R.load(odd, "invoice_extract")
    n = len(ex)
    counts = {}
    for r in ex:
        counts[r["idCliente"]] = counts.get(r["idCliente"], 0) + 1
    got = {r.idCliente: r.approx_rows for r in database.approx_top_clients(spark, odd).collect()}
    assert all(c in got for c, k in counts.items() if k >= 0.01 * n)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.005 * n for c in got)
    assert 1 in got


def test_late_payment_model_ranks_held_out_titles(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from finlake.operators import models
    from finlake.operators.titles import silver_titles

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    titles = silver_titles(read_table(spark, base, "api_responses")).cache()
    examples = models.settled_examples(titles)
    _, test_keys = examples.select(*models.KEY).randomSplit([0.8, 0.2], seed=1)
    model = models.fit_late_payment(titles.join(test_keys, models.KEY, "left_anti"))
    held_out = examples.join(test_keys, models.KEY)
    scored = models.score_late_payment(model, held_out.drop("late")).join(held_out.select(*models.KEY, "late"), models.KEY)
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late").evaluate(scored)
    assert auc >= 0.65
    open_scores = finance.late_payment_model(spark, base)
    assert open_scores.count() == titles.where(F.col("situacao").isin("aberto", "parcial")).count()


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_periods_is_an_anti_join(spark, sf001):
    assert "LeftAnti" in _plan_text(operations.pending_periods(spark, sf001))


def test_scans_prune_columns_and_push_filters(spark, sf001):
    from finlake.operators.sales import gold_sales_kpi

    plan = _plan_text(gold_sales_kpi(read_table(spark, sf001, "api_responses")))
    assert "EqualTo(endpoint,consultar_faturas)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<response_id:bigint,endpoint:string,fetched_at:timestamp,ok:boolean,body:string>"


def test_partitioned_read_prunes_partitions(spark, sf001, work):
    from finlake.operators.sinks import read_partitioned, write_partitioned

    extract = read_table(spark, sf001, "invoice_extract")
    write_partitioned(extract, os.path.join(work, "p"), ["mesReferencia"])
    back = read_partitioned(spark, os.path.join(work, "p"), extract.schema).where(F.col("mesReferencia") == "202601")
    assert "PartitionFilters: [isnotnull(mesReferencia" in _plan_text(back)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def test_stream_alerts_count_late_rows(spark, odd, work):
    # Newest responses first: every later batch brings rows for earlier hours.
    folder = _split_table(spark, odd, "api_responses", work, parts=4, order=[F.desc("fetched_at")])
    tables = os.path.join(work, "tables")
    os.makedirs(tables)
    os.symlink(folder, os.path.join(tables, "api_responses.parquet"))
    out = stream_jobs.stream_failure_alerts(spark, tables, os.path.join(work, "stream"), max_files_per_trigger=1)
    cols, rows = EXPECTED["stream_failure_alerts"](odd)
    assert not compare(out, cols, rows)


def test_stream_incremental_load_restarts_without_loss_or_repeats(spark, odd, work):
    source = read_table(spark, odd, "api_responses")
    folder = os.path.join(work, "api_responses")
    tables = os.path.join(work, "tables")
    os.makedirs(tables)
    os.symlink(folder, os.path.join(tables, "api_responses.parquet"))
    state = os.path.join(work, "stream")
    cutoff = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    source.where(F.col("fetched_at") >= F.lit(cutoff)).write.mode("append").parquet(folder)
    stream_jobs.stream_incremental_load(spark, tables, state, max_files_per_trigger=1)
    # Older responses land afterwards; the restarted stream picks up only them.
    source.where(F.col("fetched_at") < F.lit(cutoff)).write.mode("append").parquet(folder)
    out = stream_jobs.stream_incremental_load(spark, tables, state, max_files_per_trigger=1)
    cols, rows = EXPECTED["stream_incremental_load"](odd)
    assert not compare(out, cols, rows)
    ledger = spark.read.parquet(os.path.join(state, "checkpoint_ledger"))
    loaded_keys = {(r["endpoint"], r["parameter_key"]) for r in R.load(odd, "api_responses") if r["parameter_key"] is not None and R.succeeded(r)}
    assert {(r.endpoint, r.parameter_key) for r in ledger.collect()} == loaded_keys


@pytest.fixture(scope="module")
def empty_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="finlake-empty-")
    for name in ("api_responses", "checkpoint_ledger", "job_log", "invoice_extract", "opportunity_phase", "customer_cdc", "company_bronze", "state_region"):
        read_table(spark, sf001, name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    yield folder
    shutil.rmtree(folder, ignore_errors=True)
