"""The checkpoint ledger: which periods are done, which are pending, and
committing a run's finished periods.

The ledger is append-only: ``endpoint, parameter_key, last_value,
last_success, created_at``. A key is done when its latest entry (largest
``last_success``, then ``created_at``, then a non-null value first) has a
non-null ``last_value``. All keys are resolved at once as an aggregate, never
one lookup per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators.payloads import with_payload

LEDGER_SCHEMA = "endpoint string, parameter_key string, last_value string, last_success timestamp, created_at timestamp"
LEDGER_KEYS = ["endpoint", "parameter_key"]


def latest_checkpoint(ledger: DataFrame) -> DataFrame:
    """Latest entry per endpoint and key, with ``done``.

    Ties on ``last_success`` go to the larger ``created_at``, then to a
    non-null value, then to the larger value; exact repeats change nothing.
    Written as a ``max`` over a struct so each key is combined map-side.
    """
    order = F.struct(
        F.col("last_success"),
        F.col("created_at"),
        F.col("last_value").isNotNull().alias("has_value"),
        F.col("last_value"),
    )
    latest = ledger.groupBy(*LEDGER_KEYS).agg(F.max(order).alias("_latest"))
    return latest.select(
        *LEDGER_KEYS,
        F.col("_latest.last_value").alias("last_value"),
        F.col("_latest.last_success").alias("last_success"),
        F.col("_latest.last_value").isNotNull().alias("done"),
    )


def done_keys(ledger: DataFrame) -> DataFrame:
    """Endpoint and key of every done period."""
    return latest_checkpoint(ledger).where(F.col("done")).select(*LEDGER_KEYS)


def pending_periods(plan: DataFrame, ledger: DataFrame) -> DataFrame:
    """Planned requests whose endpoint and key are not done (anti join)."""
    return plan.join(done_keys(ledger), LEDGER_KEYS, "left_anti")


def reopen_recent_periods(plan: DataFrame, ledger: DataFrame, as_of: dt.date, reopen_days: int = 3) -> DataFrame:
    """Planned requests to fetch: those not done, plus done ones that may be
    half-filled: days in the last ``reopen_days`` days up to ``as_of``, the
    month of ``as_of``, and keyless requests. ``reopened`` marks done keys
    planned again."""
    done = done_keys(ledger).withColumn("_done", F.lit(True))
    marked = plan.join(done, LEDGER_KEYS, "left").withColumn("_done", F.coalesce("_done", F.lit(False)))
    recent_day = (F.col("grain") == "day") & F.col("period").between(F.lit(as_of - dt.timedelta(days=reopen_days - 1)), F.lit(as_of))
    this_month = (F.col("grain") == "month") & (F.col("period") == F.trunc(F.lit(as_of), "MM"))
    keyless = F.col("grain") == "once"
    refetch = recent_day | this_month | keyless
    return marked.where(~F.col("_done") | refetch).select(*LEDGER_KEYS, F.col("_done").alias("reopened"), "params", "period", "grain")


def ledger_entries(succeeded_keys: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Ledger rows for a run: one per distinct endpoint and non-null key that
    finished, with the key as value and the run time as both timestamps."""
    keys = succeeded_keys.where(F.col("parameter_key").isNotNull()).select(*LEDGER_KEYS).distinct()
    ts = F.lit(run_ts).cast("timestamp")
    return keys.select(*LEDGER_KEYS, F.col("parameter_key").alias("last_value"), ts.alias("last_success"), ts.alias("created_at"))


def finished_keys(responses: DataFrame) -> DataFrame:
    """Endpoint and key of responses that succeeded (empty, null or scalar
    ``Data`` included)."""
    per_key = with_payload(responses).groupBy(*LEDGER_KEYS).agg(F.max(F.col("succeeded").cast("int")).alias("_ok"))
    return per_key.where(F.col("_ok") == 1).select(*LEDGER_KEYS)


def ensure_ledger(spark: SparkSession, path: str) -> None:
    """Create an empty ledger with its fixed schema if none exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def commit_ledger(spark: SparkSession, entries: DataFrame, path: str) -> None:
    """Append a run's ledger rows in one write, after its data is written."""
    ensure_ledger(spark, path)
    entries.select(*[F.col(c) for c in ("endpoint", "parameter_key", "last_value", "last_success", "created_at")]).write.mode("append").parquet(path)


def ledger_orphans(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """Done keys without any successful landed response, with the number of
    (failed) responses landed for them."""
    latest = latest_checkpoint(ledger).where(F.col("done")).select(*LEDGER_KEYS, "last_success")
    per_key = with_payload(responses).groupBy(*LEDGER_KEYS).agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(F.col("succeeded")).alias("_ok")
    )
    joined = latest.join(per_key, LEDGER_KEYS, "left")
    return joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        *LEDGER_KEYS, "last_success", F.coalesce(F.col("landed"), F.lit(0)).cast("bigint").alias("landed")
    )


def ledger_backfill_gaps(plan: DataFrame, ledger: DataFrame) -> DataFrame:
    """Planned, done and pending counts per endpoint and month of the period,
    ignoring ledger keys outside the plan."""
    done = done_keys(ledger).withColumn("_done", F.lit(1))
    marked = plan.where(F.col("period").isNotNull()).join(done, LEDGER_KEYS, "left")
    grouped = marked.groupBy("endpoint", F.date_format("period", "yyyyMM").alias("month")).agg(
        F.count(F.lit(1)).alias("planned"), F.count("_done").alias("done")
    )
    return grouped.withColumn("pending", F.col("planned") - F.col("done"))
