"""From landed API responses to records.

A response row carries the raw body text. These operators parse it once into
a VARIANT and turn each envelope into one row per record, keeping the
request's identity (response, endpoint, period key) beside every record so
later steps can deduplicate and partition by period.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.json import (
    as_array,
    field,
    as_object,
    is_false,
    is_json_object_text,
    parse_json,
    value_text,
)

# Columns of a landed response that travel with each record.
RESPONSE_KEYS = ["response_id", "run_id", "endpoint", "parameter_key", "fetched_at"]
# Bytes that a parsed value (VARIANT) can hold at most, and from which a body may
# need more than that once parsed.
MOST_BODY = 128 << 20
LARGE_BODY = 16_000_000
TOO_LARGE = "body too large to parse"


def with_payload(responses: DataFrame) -> DataFrame:
    """Parse each body and classify the response.

    Adds ``payload`` (VARIANT, null when the body is null or not JSON),
    ``is_object`` (the body is a JSON object), ``refused`` (a JSON object whose
    ``Success`` is the boolean false), ``too_large`` (the body cannot be parsed
    for its size) and ``succeeded`` (transport ok, a JSON object, and not
    refused). A body too large fails its own response only; its ``error``, where
    responses have that column, says so.

    Of a key that an object repeats, the last value counts.
    """
    # Read when the parse is planned, so it holds for this query in any session.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    is_json = F.json_object_keys(body).isNotNull() | F.json_array_length(body).isNotNull()
    size = F.octet_length(body)
    parsed = responses.withColumn("payload", F.when(size <= MOST_BODY, parse_json(body)))
    too_large = (size > MOST_BODY) | ((size > LARGE_BODY) & F.col("payload").isNull() & is_json)
    parsed = parsed.withColumn("too_large", F.coalesce(too_large, F.lit(False)))
    if "error" in responses.columns:
        parsed = parsed.withColumn("error", F.when(F.col("too_large"), F.lit(TOO_LARGE)).otherwise(F.col("error")))
    is_obj = F.col("payload").isNotNull() & is_json_object_text(F.col("body"))
    refused = is_obj & is_false(F.try_variant_get(F.col("payload"), "$['Success']", "variant"))
    return parsed.withColumns(
        {
            "is_object": is_obj,
            "refused": refused,
            "succeeded": F.coalesce(F.col("ok"), F.lit(False)) & is_obj & ~refused,
        }
    )


def data_records(payload: Column) -> Column:
    """The records of an envelope under the loader's rule for ``Data``.

    A list gives its elements, an object gives itself; a missing, null or
    scalar ``Data`` gives none (an empty array).
    """
    as_list = F.try_variant_get(payload, "$['Data']", "array<variant>")
    as_map = F.try_variant_get(payload, "$['Data']", "map<string,variant>")
    one = F.array(F.try_variant_get(payload, "$['Data']", "variant"))
    return F.when(as_list.isNotNull(), as_list).when(as_map.isNotNull(), one)


def envelope_records(responses: DataFrame, keep: Sequence[str] = RESPONSE_KEYS) -> DataFrame:
    """One row per record of every successful response.

    Output: ``keep`` columns, ``position`` (0-based index in ``Data``) and
    ``record`` (VARIANT). Repeated responses and records stay.
    """
    # Only the raw ``ok`` column is filtered (pushed into the scan); the parsed
    # checks gate the explode instead, so each body is parsed exactly once.
    parsed = with_payload(responses.where(F.col("ok")))
    guarded = F.when(F.col("succeeded"), data_records(F.col("payload")))
    return parsed.select(*keep, F.posexplode(guarded).alias("position", "record"))


def fallback_records(payload: Column, body: Column) -> Column:
    """Records under the notebook's fallback rule, as ``array<variant>``.

    Non-JSON text gives one ``{"raw": body}`` record. Otherwise the root is
    ``Data`` when present, else ``Result`` when present, else the payload. A
    list gives its elements; an object gives its first list among ``Lista``,
    ``Items`` and ``Registros``, else itself; null and scalars give none.
    """
    data = F.try_variant_get(payload, "$['Data']", "variant")
    result = F.try_variant_get(payload, "$['Result']", "variant")
    root = F.when(data.isNotNull(), data).when(result.isNotNull(), result).otherwise(payload)
    root_list = as_array(root)
    root_map = as_object(root)
    inner = None
    for name in ("Lista", "Items", "Registros"):
        candidate = F.try_variant_get(root, f"$['{name}']", "array<variant>")
        inner = F.when(candidate.isNotNull(), candidate) if inner is None else inner.when(candidate.isNotNull(), candidate)
    from_object = inner.otherwise(F.array(root))
    raw = F.array(F.to_variant_object(F.struct(body.alias("raw"))))
    return (
        F.when(payload.isNull(), raw)
        .when(root_list.isNotNull(), root_list)
        .when(root_map.isNotNull(), from_object)
    )


def fallback_envelope_records(responses: DataFrame, keep: Sequence[str] = RESPONSE_KEYS) -> DataFrame:
    """One row per record of responses with ok true and a body, by the
    fallback rule; JSON objects whose ``Success`` is false and bodies too large
    to parse give none."""
    parsed = with_payload(responses.where(F.col("ok") & F.col("body").isNotNull()))
    guarded = F.when(~F.col("refused") & ~F.col("too_large"), fallback_records(F.col("payload"), F.col("body")))
    return parsed.select(*keep, F.posexplode(guarded).alias("position", "record"))


def record_json(records: DataFrame, record: str = "record") -> DataFrame:
    """Replace the VARIANT record by its JSON text."""
    return records.withColumn(record, F.to_json(F.col(record)))


def records_long(records: DataFrame, keep: Iterable[str], record: str = "record") -> DataFrame:
    """Long form of records: one row per record and top-level key.

    Output: ``keep`` columns, ``column_name`` (the key as written) and
    ``value`` rendered as text (strings unchanged, numbers as plain decimal
    text, booleans, nested values as JSON, JSON null as null). Records that
    are not objects give no rows.
    """
    return records.select(*keep, F.explode(as_object(F.col(record))).alias("column_name", "json_value")).select(
        *keep, "column_name", value_text(F.col("json_value")).alias("value")
    )


def union_keys(records: DataFrame, record: str = "record") -> list[str]:
    """Sorted union of the top-level keys of all records.

    Only the key names reach the driver: the union is the schema of the
    records, which grows with the number of distinct keys, not of records.
    """
    keys = records.select(F.explode(F.map_keys(as_object(F.col(record)))).alias("k")).distinct()
    return sorted(row.k for row in keys.collect())


def widen_records(records: DataFrame, keys: Sequence[str], keep: Sequence[str], record: str = "record") -> DataFrame:
    """One string column per key of ``keys``, null where a record lacks the
    key or holds JSON null; values rendered as by :func:`records_long`."""
    return records.select(*keep, *[value_text(field(F.col(record), k)).alias(k) for k in keys])


def widened_long(records: DataFrame, keys: Sequence[str], keep: Sequence[str], record: str = "record") -> DataFrame:
    """Long form of :func:`widen_records`: one row per record and key."""
    if not keys:
        empty = records.select(*keep, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"))
        return empty.where(F.lit(False))
    cells = F.array(*[F.struct(F.lit(k).alias("column_name"), value_text(field(F.col(record), k)).alias("value")) for k in keys])
    return records.select(*keep, F.explode(cells).alias("cell")).select(*keep, "cell.column_name", "cell.value")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; a column a
    batch lacks reads as null there."""
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``.

    Written as an aggregate (``max_by`` over a struct) rather than a window so
    Spark pre-aggregates each key map-side: a hot key costs one row per task
    before the shuffle instead of one huge sorted partition.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[c].alias(c) for c in columns])
