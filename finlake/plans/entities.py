"""Silver tables of all business entities, kept current from landed responses.

Each entity is one line of configuration: the endpoint that delivers it, the table
that holds it and the record keys that identify it. A table has one row per entity
with its latest values, typed, each kind in a map under the field's own name, so
that new fields need no change of the table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.json import as_object, field, value_text
from finlake.functions.text import blank_to_null
from finlake.functions.values import br_date, iso_timestamp, json_amount
from finlake.operators.payloads import envelope_records, latest_per_key
from finlake.operators.sales import RECORD_ORDER
from finlake.operators.sinks import ensure_database, snapshot_folder
from finlake.plans.loads import RUN_TS, land_records, silver_job
from finlake.session import run_folder
from finlake.sources.tables import read_table


@dataclass(frozen=True)
class Entity:
    endpoint: str
    table: str
    keys: tuple[str, ...]


ENTITIES = [
    Entity("consultar_faturas", "slv_faturas", ("CodigoEmpresa", "NumeroFatura")),
    Entity("pedidos_vendas", "slv_pedidos", ("CodigoEmpresa", "NumeroPedido")),
    Entity("titulos_receber", "slv_titulos_receber", ("CodigoEmpresa", "NumeroTitulo", "Parcela")),
    Entity("titulos_pagar", "slv_titulos_pagar", ("CodigoEmpresa", "NumeroTitulo", "Parcela")),
    Entity("consulta_saldo_contabil", "slv_saldos", ("CodigoEmpresa", "AnoMes", "CodigoContaContabil")),
    Entity("obter_clientes", "slv_clientes", ("Codigo",)),
    Entity("consultar_fornecedor", "slv_fornecedores", ("Codigo",)),
]
KINDS = ["dates", "times", "amounts", "texts"]
# The kind of a field follows from its name; the first that fits counts.
KIND_NAMES = {"times": "^DataAtualizacao$", "dates": "^Data", "amounts": "^(Valor|Saldo|Debito$|Credito$)"}


def field_kind(name: Column) -> Column:
    kind = F.lit("texts")
    for known, pattern in reversed(KIND_NAMES.items()):
        kind = F.when(name.rlike(pattern), F.lit(known)).otherwise(kind)
    return kind


def typed_fields(record: Column) -> list[Column]:
    """The fields of a record as one map per kind. Nested, blank and unreadable
    values are left out."""
    nested = lambda value: F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
    readers = {
        "dates": lambda value: br_date(F.try_variant_get(value, "$", "string")),
        "times": lambda value: iso_timestamp(F.trim(F.try_variant_get(value, "$", "string"))),
        "amounts": json_amount,
        "texts": lambda value: F.when(~nested(value), blank_to_null(value_text(value))),
    }

    def values(kind: str) -> Column:
        own = F.map_filter(as_object(record), lambda name, _: field_kind(name) == kind)
        return F.map_filter(F.transform_values(own, lambda _, value: readers[kind](value)), lambda _, value: value.isNotNull())

    return [values(kind).alias(kind) for kind in KINDS]


def latest_entities(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest version of each entity among ``records``, with its place in the
    order of versions. Records without a whole key are left out."""
    parts = [blank_to_null(value_text(field(F.col("record"), key))).alias(f"key_{i}") for i, key in enumerate(keys, 1)]
    typed = records.select(*parts, F.struct(*RECORD_ORDER).alias("version"), *typed_fields(F.col("record")))
    names = [f"key_{i}" for i in range(1, len(keys) + 1)]
    return latest_per_key(typed.dropna(subset=names), names, ["version"])


def refresh_entities(
    spark: SparkSession, responses: DataFrame, lake: str, database: str, work: str, run_ts: dt.datetime, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Bring the table of every entity up to date with newly landed responses.

    The newest version of each entity wins, whatever the order of the runs, so
    repeating one changes nothing. Start and end of each table are logged in
    ``lake/job_log``. The tables are views in ``database`` that leave out versions.
    """
    wanted = responses.where(F.col("endpoint").isin(*[entity.endpoint for entity in entities]))
    landed = land_records(envelope_records(wanted, ["endpoint", *RECORD_ORDER[:2]]), os.path.join(work, "records"))
    ensure_database(spark, database, os.path.join(lake, "database"))
    for entity in entities:
        latest = latest_entities(landed.where(F.col("endpoint") == entity.endpoint), entity.keys)
        current = snapshot_folder(os.path.join(lake, entity.table))
        try:
            known = spark.read.schema(latest.schema).parquet(current)
        except AnalysisException:
            known = latest.limit(0)
        keys = [column for column in latest.columns if column.startswith("key_")]
        rows = latest_per_key(known.unionByName(latest), keys, ["version"])
        silver_job(spark, "silver_refresh", entity.table, rows, lake, f"{os.path.basename(work)}-{entity.table}", run_ts)
        columns = ", ".join([*keys, *KINDS])
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{entity.table}` AS SELECT {columns} FROM parquet.`{current}`")


def entity_fields(table: DataFrame, endpoint: str) -> DataFrame:
    """A Silver table with one row per entity and field, values as text."""
    texts = {
        "dates": lambda _, value: F.date_format(value, "yyyy-MM-dd"),
        "times": lambda _, value: F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss"),
        "amounts": lambda _, value: value.cast("string"),
        "texts": lambda _, value: value,
    }
    fields = F.map_concat(*[F.transform_values(kind, texts[kind]) for kind in KINDS])
    keys = [F.col(key) if key in table.columns else F.lit(None).cast("string").alias(key) for key in ("key_1", "key_2", "key_3")]
    return table.select(F.lit(endpoint).alias("endpoint"), *keys, F.explode(fields).alias("field", "value"))


def silver_refresh_job(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Refresh all Silver tables from the landed responses; returns their fields."""
    work = run_folder(spark, "silver_refresh")
    database = os.path.basename(work).replace("-", "_")
    refresh_entities(spark, read_table(spark, base_dir, "api_responses"), os.path.join(work, "lake"), database, work, run_ts)
    fields = None
    for entity in ENTITIES:
        rows = entity_fields(spark.table(f"{database}.{entity.table}"), entity.endpoint)
        fields = rows if fields is None else fields.unionByName(rows)
    return fields
