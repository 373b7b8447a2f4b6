"""Operational views of the loader: run logs, audits, record counts,
failures, freshness, late arrivals, quarantine and schema drift."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.json import as_object, field, value_text
from finlake.functions.text import blank_to_null, normalize_name, trimmed_upper
from finlake.functions.values import utc_date
from finlake.operators.payloads import data_records, envelope_records, with_payload
from finlake.operators.stats import exact_median, magnitude

ERROR_TEXT_LIMIT = 4000


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Each response with ``failed`` (transport failure, body not a JSON
    object, or refused) and ``records`` (the number of records its envelope
    holds under the ``Data`` rule, 0 for failures)."""
    return parsed_outcomes(responses).drop("payload")


def parsed_outcomes(responses: DataFrame) -> DataFrame:
    """The same with the parsed ``payload``."""
    parsed = with_payload(responses)
    count = F.coalesce(F.size(data_records(F.col("payload"))), F.lit(0))
    return parsed.withColumns(
        {
            "failed": ~F.col("succeeded"),
            "records": F.when(F.col("succeeded"), F.greatest(count, F.lit(0))).otherwise(F.lit(0)),
        }
    )


def run_log(responses: DataFrame) -> DataFrame:
    """One log row per run and endpoint of the responses."""
    return summarize_runs(response_outcomes(responses))


def summarize_runs(outcomes: DataFrame) -> DataFrame:
    """One log row per run and endpoint: status, records loaded and the text
    of the first failure (error, else body, cut to 4,000 characters)."""
    first_failure = F.min_by(
        F.substring(F.coalesce(F.col("error"), F.col("body"), F.lit("")), 1, ERROR_TEXT_LIMIT),
        F.when(F.col("failed"), F.struct("fetched_at", "response_id")),
    )
    grouped = outcomes.groupBy("run_id", "endpoint").agg(
        F.max(F.col("failed").cast("int")).alias("_any_failed"),
        F.sum("records").cast("bigint").alias("rows"),
        first_failure.alias("_first_error"),
    )
    failed = grouped["_any_failed"] == 1
    return grouped.select(
        F.col("run_id").alias("execution_id"),
        "endpoint",
        F.when(failed, F.lit("ERROR")).otherwise(F.lit("SUCCESS")).alias("status"),
        "rows",
        F.when(failed, F.substring(F.coalesce("_first_error", F.lit("")), 1, ERROR_TEXT_LIMIT)).otherwise(F.lit("")).alias("error_message"),
    )


def row_counts(responses: DataFrame) -> DataFrame:
    """Records per endpoint that occurs (0 when none) and a total row, which
    exists even for an empty input; one pass over the responses."""
    per_endpoint = response_outcomes(responses).groupBy("endpoint").agg(F.sum("records").cast("bigint").alias("records"))
    total = per_endpoint.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))
    return per_endpoint.select("endpoint", "records", F.lit(False).alias("is_total")).unionByName(
        total.select(F.lit(None).cast("string").alias("endpoint"), "records", F.lit(True).alias("is_total"))
    )


def run_audit(responses: DataFrame, execution_type: str = "normal") -> DataFrame:
    """One audit row per run that returned records: endpoints with records
    and their sorted list, failed responses and first and last fetch."""
    outcomes = response_outcomes(responses)
    per_endpoint = outcomes.groupBy("run_id", "endpoint").agg(
        F.sum("records").alias("records"),
        F.count_if("failed").alias("errors"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    with_data = F.when(F.col("records") > 0, F.col("endpoint"))
    runs = per_endpoint.groupBy("run_id").agg(
        F.count(with_data).alias("endpoints_processed"),
        F.sort_array(F.collect_list(with_data)).alias("endpoints_list"),
        F.sum("errors").cast("bigint").alias("errors_count"),
        F.min("first").alias("first"),
        F.max("last").alias("timestamp"),
    )
    return runs.where(F.col("endpoints_processed") > 0).select(
        F.col("run_id").alias("execution_id"),
        utc_date("first").alias("execution_date"),
        F.lit(execution_type).alias("execution_type"),
        "endpoints_processed",
        "endpoints_list",
        "errors_count",
        "timestamp",
    )


def step_outcomes(job_log: DataFrame, keys: list[str]) -> DataFrame:
    """Step outcomes, rows and last success per ``keys`` and UTC ``day`` of
    ``started_at``; rewritten log rows count once."""
    once = job_log.dropDuplicates(["log_id"])
    status = trimmed_upper(F.col("status"))
    status = F.when(status == "ERRO", F.lit("ERROR")).otherwise(status)
    rows = once.withColumns({"_status": status, "day": utc_date("started_at")})
    return rows.groupBy(*keys, "day").agg(
        F.count_if(F.col("_status") == "STARTED").alias("started"),
        F.count_if(F.col("_status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("_status") == "ERROR").alias("failed"),
        F.sum(F.when(F.col("_status") == "SUCCESS", F.coalesce("rows_processed", F.lit(0)))).alias("rows_processed"),
        F.max(F.when(F.col("_status") == "SUCCESS", F.col("finished_at"))).alias("last_success"),
    )


def daily_health(steps: DataFrame, subject: str, unfinished: Column) -> DataFrame:
    """Totals of step outcomes per ``subject`` and day."""
    return steps.groupBy(subject, "day").agg(
        F.count_distinct("run_id").alias("runs"),
        F.sum("started").cast("bigint").alias("started"),
        F.sum("succeeded").cast("bigint").alias("succeeded"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count_if(unfinished).alias("unfinished"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint").alias("rows_processed"),
        F.max("last_success").alias("last_success"),
    )


def job_health(job_log: DataFrame) -> DataFrame:
    """Runs, step outcomes, unfinished steps, rows and last success per job
    and day."""
    steps = step_outcomes(job_log, ["job_name", "run_id", "table_name"])
    return daily_health(steps, "job_name", (F.col("started") > 0) & (F.col("succeeded") + F.col("failed") == 0))


def table_health(job_log: DataFrame) -> DataFrame:
    """The same per table, over all jobs. A run that started on a table is
    unfinished when no step of it on that table ended, on any day."""
    steps = step_outcomes(job_log, ["table_name", "run_id"])
    # A run has one row per table and day here, so the window stays small.
    ended = F.sum(F.col("succeeded") + F.col("failed")).over(Window.partitionBy("table_name", "run_id"))
    return daily_health(steps.withColumn("ended", ended), "table_name", (F.col("started") > 0) & (F.col("ended") == 0))


def unusual_runs(job_log: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Successful runs whose row count lies further from the median of their job
    and weekday than ``tolerance`` times the median distance from it. Medians, so
    that a few extreme runs do not hide others."""
    once = job_log.dropDuplicates(["log_id"]).where(trimmed_upper(F.col("status")) == "SUCCESS")
    runs = once.groupBy("job_name", "run_id").agg(
        utc_date(F.min("started_at")).alias("day"), F.sum(F.coalesce("rows_processed", F.lit(0))).cast("bigint").alias("rows")
    )
    group = ["job_name", "weekday"]
    runs = runs.withColumn("weekday", F.dayofweek("day"))
    typical = exact_median(runs, group, "rows", magnitude("rows")).withColumnRenamed("median", "typical_rows")
    judged = runs.join(typical, group).withColumn("distance", F.abs(F.col("rows") - F.col("typical_rows")))
    spread = exact_median(judged, group, "distance", magnitude("distance")).withColumnRenamed("median", "spread")
    unusual = judged.join(spread, group).where(F.col("distance") > tolerance * F.col("spread"))
    return unusual.select("job_name", "run_id", "day", "rows", "typical_rows", "spread")


def freshness_check(responses: DataFrame, as_of: dt.datetime, sla_hours: float = 24.0) -> DataFrame:
    """Age in hours of the newest successful load per endpoint at ``as_of``."""
    parsed = with_payload(responses)
    newest = parsed.groupBy("endpoint").agg(F.max(F.when(F.col("succeeded"), F.col("fetched_at"))).alias("newest"))
    seconds = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest"))
    age = (seconds / F.lit(3.6e9)).cast("double")
    return newest.select(
        "endpoint", "newest", age.alias("age_hours"), F.coalesce(age <= F.lit(sla_hours), F.lit(False)).alias("fresh")
    )


def failure_kind(parsed: DataFrame) -> Column:
    """Kind of failure of a parsed response, null when it is not one."""
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return (
        F.when(~ok & F.col("http_status").isNull(), F.lit("timeout"))
        .when(~ok, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("too_large"), F.lit("too_large"))
        .when(F.col("payload").isNull(), F.lit("not_json"))
        .when(F.col("refused"), F.lit("refused"))
    )


def response_error_summary(responses: DataFrame) -> DataFrame:
    """Failures per endpoint and kind, with the retry effort spent on them."""
    parsed = with_payload(responses).withColumn("_kind", failure_kind(F.col("payload")))
    # Gate with an explode rather than a filter: a filter on the parsed kind
    # would be pushed below the parse and make Spark parse each body again.
    failures = parsed.select("endpoint", "attempts", F.explode(F.when(F.col("_kind").isNotNull(), F.array("_kind"))).alias("failure"))
    return failures.groupBy("endpoint", "failure").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.max("attempts").cast("int").alias("max_attempts"),
    )


def period_date(parameter_key: Column) -> Column:
    """Date a period key covers: ``yyyyMMdd`` alone or after the last
    underscore gives the day; ``yyyyMM`` after the last underscore gives the
    month's first day; other keys give null."""
    suffix = F.substring_index(parameter_key, "_", -1)
    day = F.when(suffix.rlike(r"^[0-9]{8}$"), F.try_to_date(suffix, "yyyyMMdd"))
    month = F.when(parameter_key.contains("_") & suffix.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(suffix, F.lit("01")), "yyyyMMdd"))
    return F.coalesce(day, month)


def late_arrivals(responses: DataFrame, max_days: int = 30) -> DataFrame:
    """Responses fetched more than ``max_days`` days after their period."""
    dated = responses.withColumn("period_date", period_date(F.col("parameter_key"))).where(F.col("period_date").isNotNull())
    late = dated.withColumn("days_late", F.datediff(utc_date("fetched_at"), F.col("period_date")))
    return late.where(F.col("days_late") > max_days).select("response_id", "endpoint", "parameter_key", "period_date", "days_late")


def quarantine_reason(parsed: DataFrame) -> Column:
    """First reason a parsed response cannot be loaded, null when loadable."""
    ok = F.coalesce(F.col("ok"), F.lit(False))
    has_data = F.try_variant_get(F.col("payload"), "$['Data']", "variant").isNotNull()
    return (
        F.when(~ok, F.lit("transport_failed"))
        .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("empty_body"))
        .when(F.col("too_large"), F.lit("too_large"))
        .when(F.col("payload").isNull(), F.lit("not_json"))
        .when(F.col("refused"), F.lit("refused"))
        .when(~F.col("is_object") | ~has_data, F.lit("no_envelope"))
    )


def classify_for_quarantine(responses: DataFrame) -> DataFrame:
    """Every response with its parsed ``payload`` and ``reason`` (null when
    loadable), in one projection."""
    parsed = with_payload(responses)
    return parsed.withColumn("reason", quarantine_reason(F.col("payload"))).drop("is_object", "refused", "succeeded", "too_large")


# Record keys that identify a business record, per endpoint.
BUSINESS_KEYS = {
    "consultar_faturas": ["CodigoEmpresa", "NumeroFatura"],
    "pedidos_vendas": ["CodigoEmpresa", "NumeroPedido"],
    "titulos_receber": ["CodigoEmpresa", "NumeroTitulo", "Parcela"],
    "titulos_pagar": ["CodigoEmpresa", "NumeroTitulo", "Parcela"],
    "consulta_saldo_contabil": ["CodigoEmpresa", "AnoMes", "CodigoContaContabil"],
    "obter_clientes": ["Codigo"],
    "consultar_fornecedor": ["Codigo"],
}


def load_reconciliation(responses: DataFrame, business_keys: dict[str, list[str]] = BUSINESS_KEYS) -> DataFrame:
    """Landed records against what Silver keeps of them, per endpoint:
    responses, unusable ones (those that quarantine takes), records, records
    without a whole key, distinct keys kept, and records superseded by another
    version of their key."""
    classified = classify_for_quarantine(responses.where(F.col("endpoint").isin(*business_keys)))
    # Every response gives at least one row; its first row counts it.
    loadable = F.when(F.col("reason").isNull(), data_records(F.col("payload")))
    rows = classified.select("endpoint", F.col("reason").isNotNull().alias("unusable"), F.posexplode_outer(loadable).alias("position", "record"))
    key = F.lit(None).cast("array<string>")
    for endpoint, names in business_keys.items():
        parts = [blank_to_null(value_text(field(F.col("record"), name))) for name in names]
        whole = F.when(reduce(and_, [part.isNotNull() for part in parts]), F.array(*parts))
        key = F.when(F.col("endpoint") == endpoint, whole).otherwise(key)
    first = F.coalesce("position", F.lit(0)) == 0
    per_key = rows.select("endpoint", "position", "unusable", first.alias("first"), key.alias("key")).groupBy("endpoint", "key").agg(
        F.count_if("first").alias("responses"), F.count_if("unusable").alias("unusable"), F.count("position").alias("records")
    )
    keyed = F.col("key").isNotNull()
    totals = per_key.groupBy("endpoint").agg(
        *[F.sum(c).alias(c) for c in ("responses", "unusable", "records")],
        F.coalesce(F.sum(F.when(~keyed, F.col("records"))), F.lit(0)).alias("keyless"),
        F.count_if(keyed).alias("kept"),
    )
    return totals.withColumn("superseded", F.col("records") - F.col("keyless") - F.col("kept"))


def schema_drift_report(responses: DataFrame) -> DataFrame:
    """Per endpoint and Bronze column: first and last fetch of a record
    holding the key (a JSON null counts), records holding it and the
    endpoint's record total."""
    records = envelope_records(responses)
    names = F.array_distinct(F.transform(F.map_keys(as_object(F.col("record"))), normalize_name))
    # Each record yields one entry per Bronze name plus one marker entry, so a
    # single aggregate counts both the records holding each name and all
    # records of the endpoint: the records are read and parsed once.
    entries = F.concat(
        F.transform(F.coalesce(names, F.array().cast("array<string>")), lambda n: F.struct(n.alias("column_name"), F.lit(False).alias("_marker"))),
        F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(True).alias("_marker"))),
    )
    exploded = records.select("endpoint", "fetched_at", F.explode(entries).alias("_e")).select("endpoint", "fetched_at", "_e.*")
    counted = exploded.groupBy("endpoint", "column_name", "_marker").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("records_with")
    )
    # The window runs over the aggregated rows: one per endpoint and name.
    total = F.max(F.when(F.col("_marker"), F.col("records_with"))).over(Window.partitionBy("endpoint"))
    return counted.withColumn("records_total", total).where(~F.col("_marker")).select(
        "endpoint", "column_name", "first_seen", "last_seen", "records_with", "records_total"
    )


def normalize_column_names(responses: DataFrame) -> DataFrame:
    """Every raw record key per endpoint with its Bronze name, flagging keys
    whose Bronze name another key of the endpoint shares."""
    records = envelope_records(responses)
    raw = records.select("endpoint", F.explode(F.map_keys(as_object(F.col("record")))).alias("raw_name")).distinct()
    named = raw.withColumn("normalized_name", normalize_name(F.col("raw_name")))
    shared = named.groupBy("endpoint", "normalized_name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(shared, ["endpoint", "normalized_name"]).select(
        "endpoint", "raw_name", "normalized_name", (F.col("_n") > 1).alias("collides")
    )
