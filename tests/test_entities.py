"""Silver tables and declared checks over successive runs. Records are made up."""

from __future__ import annotations

import datetime as dt

from finlake.operators.descriptors import declared_checks, publish_table
from finlake.plans import entities
from tests.test_dirty_input import NOON, RUN_TS, responses


def test_runs_end_as_one_run_over_all(spark, tmp_path):
    df = responses(
        spark,
        ("obter_clientes", None, '{"Data":[{"Codigo":" 1 ","Nome":"Ana","Ativo":true},{"Codigo":"2","DataAtualizacao":"2026-05-04T01:02:03"}]}'),
        ("obter_clientes", None, '{"Data":[{"Codigo":"1","Nome":"Ana B","nome":"x","ValorLimite":"1.000,5"},{"Codigo":" "}]}'),
        ("titulos_pagar", None, '{"Data":{"CodigoEmpresa":"1","NumeroTitulo":7,"Parcela":"1","DataEmissao":"4/5/2026","Itens":[1]}}'),
    )

    def tables(name, *runs):
        for i, run in enumerate(runs):
            entities.refresh_entities(spark, run, str(tmp_path / name), f"silver_{name}", str(tmp_path / f"{name}-{i}"), RUN_TS)
        found = [entities.entity_fields(spark.table(f"silver_{name}.{e.table}"), e.endpoint).collect() for e in entities.ENTITIES]
        return sorted(tuple(row) for rows in found for row in rows if row)

    whole = tables("once", df)
    later, earlier = df.where("response_id > 0"), df.where("response_id = 0")
    assert whole == tables("ordered", earlier, later) == tables("reversed", later, earlier, earlier)
    assert [(r[4], r[5]) for r in whole if r[1] == "1" and r[0] == "obter_clientes"] == [
        ("Codigo", "1"), ("Nome", "Ana B"), ("ValorLimite", "1000.50"), ("nome", "x"),
    ]
    log = spark.read.parquet(str(tmp_path / "ordered" / "job_log")).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in log} == {"STARTED": 14, "SUCCESS": 14}


def test_a_new_descriptor_is_checked(spark, tmp_path):
    rows = spark.createDataFrame([("a", -1), ("a", None)], "name string, amount int")
    columns = {"name": {"type": "string", "checks": ["unique"]}, "amount": {"type": "bigint", "checks": ["non_negative", "not_null"]}, "gone": {"type": "date", "checks": ["not_null"]}}
    publish_table(rows, str(tmp_path), "t", {"source": "e", "freshness_hours": 2, "columns": columns})
    publish_table(rows.limit(0), str(tmp_path), "none", {"source": "other", "freshness_hours": 2, "columns": {"name": {"type": "string", "checks": ["not_null"]}}})
    landed = responses(spark, ("e", None, '{"Data":[]}'))
    found = declared_checks(spark, str(tmp_path), landed, NOON.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=1))
    assert {(r.table_name, r.check_name, r.column_name): r.violations for r in found.collect()} == {
        ("t", "freshness", None): 0, ("t", "type", "name"): 0, ("t", "type", "amount"): 1, ("t", "type", "gone"): 1,
        ("t", "unique", "name"): 1, ("t", "non_negative", "amount"): 1, ("t", "not_null", "amount"): 1,
        ("none", "freshness", None): 1, ("none", "type", "name"): 0, ("none", "not_null", "name"): 0,
    }
