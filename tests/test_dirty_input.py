"""Loads over bodies that differ a little from the usual ones. All bodies
here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from finlake.operators import opportunities, sales
from finlake.operators.payloads import envelope_records, union_keys, widened_long

SCHEMA = (
    "response_id bigint, run_id string, endpoint string, parameter_key string, request_params string, "
    "fetched_at timestamp, http_status int, attempts int, ok boolean, body string, error string"
)
NOON = dt.datetime(2026, 5, 4, 12)
RUN_TS = dt.datetime(2026, 7, 1, 3, tzinfo=dt.timezone.utc)


def responses(spark, *rows):
    """Responses of (endpoint, key, body); a null body is a failed fetch."""
    full = [(i, "r", e, k, None, NOON + dt.timedelta(hours=i), 200, 1, b is not None, b, None if b else "timed out") for i, (e, k, b) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def tables(df, folder) -> str:
    df.write.parquet(os.path.join(folder, "api_responses.parquet"))
    return str(folder)


def test_a_repeated_key_keeps_its_last_value(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    records = envelope_records(responses(spark, ("e", None, '{"Data":[{"a":1,"a":2}]}')))
    assert [r.j for r in records.select(F.to_json("record").alias("j")).collect()] == ['{"a":2}']


def test_keys_with_quotes_are_read(spark):
    records = envelope_records(responses(spark, ("e", None, """{"Data":[{"D'Agua":1,"a'b\\"c":"x"}]}""")), ["response_id"])
    rows = widened_long(records, union_keys(records), ["response_id"]).collect()
    assert {r.column_name: r.value for r in rows} == {"D'Agua": "1", "a'b\"c": "x"}


def test_small_amounts_are_summed_before_rounding(spark):
    items = ",".join(['{"CodigoProduto":"p","Quantidade":1,"ValorUnitario":0.00004}'] * 10)
    body = f'{{"Data":[{{"CodigoEmpresa":"1","NumeroPedido":"1","DataEmissao":"1/5/2026","Itens":[{items}]}}]}}'
    assert str(sales.sales_by_product(responses(spark, ("pedidos_vendas", None, body))).first().revenue) == "0.0004"


def test_any_decomposed_letter_is_composed(spark):
    rows = [(1, 1, "Mañana", NOON, None, 1), (2, 2, " PROSPECÇÃO", NOON, None, 1), (3, 3, None, NOON, None, 1)]
    phases = spark.createDataFrame(rows, "idFaseOportunidade long, idLead long, situacao string, dataInicio timestamp, dataFinal timestamp, idUsuario long")
    assert {r.idLead: r.phase for r in opportunities.lead_current_phase(phases).collect()} == {1: "Ma\u00f1ana", 2: "Prospecção", 3: None}
