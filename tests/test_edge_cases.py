"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from finlake.operators import ledger, planning
from finlake.operators.payloads import envelope_records, fallback_envelope_records, record_json, records_long, union_keys, widened_long
from finlake.sources.api import FetchPolicy, send_with_retries

RESPONSE_SCHEMA = (
    "response_id bigint, run_id string, endpoint string, parameter_key string, request_params string, "
    "fetched_at timestamp, http_status int, attempts int, ok boolean, body string, error string"
)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def responses(spark, bodies, ok=True, endpoint="e"):
    rows = [(i, "run", endpoint, f"k{i}", "{}", T0 + dt.timedelta(minutes=i), 200, 1, ok, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


# Envelope shapes, made up for the test: (body, records under the loader
# rule, records under the fallback rule).
ENVELOPES = [
    ('{"Data":[{"a":1},{"a":2}]}', 2, 2),
    ('{"Data":{"a":1}}', 1, 1),
    ('{"Data":[]}', 0, 0),
    ('{"Data":null}', 0, 0),
    ('{"Data":"821"}', 0, 0),
    ('{"Data":{"Lista":[{"a":1},{"a":2}]}}', 1, 2),
    ('{"Data":{"Lista":[]}}', 1, 0),
    ('{"Result":{"Items":[{"a":1}]}}', 0, 1),
    ('[{"a":1}]', 0, 1),
    ('{"Success":false,"Data":[]}', 0, 0),
    ("<html>", 0, 1),
]


@pytest.mark.parametrize("body,loader,fallback", ENVELOPES)
def test_envelope_rules(spark, body, loader, fallback):
    df = responses(spark, [body])
    assert envelope_records(df).count() == loader
    assert fallback_envelope_records(df).count() == fallback


def test_non_json_body_becomes_raw_record(spark):
    rows = record_json(fallback_envelope_records(responses(spark, ["<html>oops"]))).collect()
    assert [json.loads(r.record) for r in rows] == [{"raw": "<html>oops"}]


def test_failed_transport_gives_no_records(spark):
    assert envelope_records(responses(spark, ['{"Data":[{"a":1}]}'], ok=False)).count() == 0


def test_values_become_exact_text(spark):
    # Made-up records: a nested object, a code with leading zeros, a number
    # with more digits than a double holds and one written with an exponent.
    bodies = ['{"Data":[{"a":1,"c":{"k":true}},{"b":"0007","d":12345678901234567890.12,"e":1.2345678901234567e+19,"f":null,"g":""}]}']
    records = envelope_records(responses(spark, bodies), ["response_id"])
    keys = union_keys(records)
    assert keys == ["a", "b", "c", "d", "e", "f", "g"]
    cells = {(r.position, r.column_name): r.value for r in widened_long(records, keys, ["position"]).collect()}
    assert cells[(0, "a")] == "1" and cells[(0, "b")] is None and json.loads(cells[(0, "c")]) == {"k": True}
    assert cells[(1, "b")] == "0007" and cells[(1, "a")] is None
    assert cells[(1, "d")] == "12345678901234567890.12"
    assert cells[(1, "e")] == "12345678901234567000"
    assert cells[(1, "f")] is None and cells[(1, "g")] == ""
    long = {(r.position, r.column_name) for r in records_long(records, ["position"]).collect()}
    assert (1, "f") in long and (0, "b") not in long


def test_resolve_window_falls_back(spark):
    rows = [
        (1, "r", "titulos_receber", "x", '{"DataVencimentoInicio": "7/1/2026", "DataVencimentoFim": "31/01/2026"}', T0, 200, 1, True, "{}", None),
        (2, "r", "titulos_pagar", "x", '{"DataVencimentoInicio": "07/01/2026"}', T0, 200, 1, True, "{}", None),
        (3, "r", "pedidos_vendas", "x", '{"DataEmissaoInicio": "10/02/2026", "DataEmissaoFim": "01/02/2026"}', T0, 200, 1, True, "{}", None),
        (4, "r", "consulta_saldo_contabil", "x", '{"AnoMes": "202402"}', T0, 200, 1, True, "{}", None),
        (5, "r", "consulta_saldo_contabil", "x", '{"AnoMes": "2024-02"}', T0, 200, 1, True, "{}", None),
        (6, "r", "consultar_faturas", "x", "{}", T0, 200, 1, True, "{}", None),
    ]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    got = {r.response_id: (r.window_start, r.window_end, r.defaulted) for r in planning.resolve_window(df, dt.date(2026, 3, 10)).collect()}
    assert got[1] == (dt.date(2026, 1, 7), dt.date(2026, 1, 31), False)
    assert got[2] == (dt.date(2026, 2, 8), dt.date(2026, 3, 10), True)
    assert (got[2][1] - got[2][0]).days + 1 == 31
    assert got[3] == (dt.date(2026, 2, 10), dt.date(2026, 2, 1), False)
    assert got[4] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29), False)
    assert got[5] == (dt.date(2026, 3, 1), dt.date(2026, 3, 31), True)
    assert 6 not in got


def test_grids(spark):
    days = [r.day for r in planning.day_grid(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).collect()]
    assert days == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert planning.day_grid(spark, dt.date(2024, 3, 1), dt.date(2024, 2, 28)).count() == 0
    companies = spark.createDataFrame([("0007",), ("7",)], "codigo string")
    months = planning.entity_month_grid(companies, dt.date(2025, 11, 30), dt.date(2026, 2, 1))
    assert sorted(r.parameter_key for r in months.collect()) == sorted(
        f"{c}_{m}" for c in ("0007", "7") for m in ("202511", "202512", "202601", "202602")
    )
    assert planning.entity_month_grid(companies, dt.date(2026, 2, 1), dt.date(2025, 11, 30)).count() == 0


def test_request_params_keep_leading_zeros(spark):
    companies = spark.createDataFrame([("0007",)], "codigo string")
    plan = planning.request_plan(spark, companies, dt.date(2026, 1, 7), dt.date(2026, 1, 7))
    invoice = plan.where("endpoint = 'consultar_faturas'").first()
    assert invoice.parameter_key == "0007_20260107"
    assert dict(invoice.params) == {"CodigoEmpresa": "0007", "DataFatura": "07/01/2026"}
    balance = plan.where("endpoint = 'consulta_saldo_contabil'").first()
    assert dict(balance.params) == {"CodigoEmpresa": "0007", "AnoMes": "202601", "CodigoContaContabil": ""}
    assert plan.where("endpoint = 'consultar_fornecedor'").first().parameter_key == "todos"


def test_distinct_entities_fallback(spark):
    table = spark.createDataFrame([("0007",), ("0007",), (None,)], "codigo string")
    assert [r.codigo for r in planning.distinct_entities(spark, table, ["9"]).collect()] == ["0007"]
    empty = spark.createDataFrame([(None,)], "codigo string")
    assert sorted(r.codigo for r in planning.distinct_entities(spark, empty, ["0001", "1001"]).collect()) == ["0001", "1001"]
    assert planning.distinct_entities(spark, None, ["0001"]).count() == 1


def test_pending_respects_endpoint_and_null_values(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    led = spark.createDataFrame(
        [
            ("titulos_receber", "20260101", "20260101", t1, t1),
            ("titulos_pagar", "20260102", "20260102", t1, t1),
            ("titulos_pagar", "20260102", None, t2, t2),
            ("titulos_pagar", "20260103", None, t1, t1),
            ("titulos_pagar", "20260103", "20260103", t1, t1),
        ],
        ledger.LEDGER_SCHEMA,
    )
    plan = spark.createDataFrame(
        [("titulos_receber", "20260101"), ("titulos_pagar", "20260101"), ("titulos_pagar", "20260102"), ("titulos_pagar", "20260103")],
        "endpoint string, parameter_key string",
    )
    pending = {(r.endpoint, r.parameter_key) for r in ledger.pending_periods(plan, led).collect()}
    assert pending == {("titulos_pagar", "20260101"), ("titulos_pagar", "20260102")}


def test_fetch_retries_and_gives_up():
    policy = FetchPolicy()
    waits = []
    calls = {"n": 0}

    def flaky(endpoint, params, timeout):
        calls["n"] += 1
        if calls["n"] < 3:
            raise TimeoutError("slow")
        return 200, '{"Data":[]}'

    out = send_with_retries(flaky, "e", {}, policy, waits.append, random.Random(1))
    assert out["ok"] and out["attempts"] == 3 and out["http_status"] == 200
    assert 5 <= waits[0] < 15 and 10 <= waits[1] < 30

    def down(endpoint, params, timeout):
        return 503, "busy"

    out = send_with_retries(down, "e", {}, policy, waits.append, random.Random(1))
    assert not out["ok"] and out["attempts"] == 3 and out["error"] == "HTTP 503"

    def missing(endpoint, params, timeout):
        return 404, "no"

    out = send_with_retries(missing, "e", {}, policy, waits.append, random.Random(1))
    assert not out["ok"] and out["attempts"] == 1


def test_fetch_table_paces_and_keeps_failures(spark):
    from finlake.sources.api import fetch

    def transport():
        def send(endpoint, params, timeout):
            if params.get("fail") == "yes":
                raise ConnectionError("refused")
            return 200, json.dumps({"Data": [params]})
        return send

    requests = spark.createDataFrame(
        [("e", f"k{i}", {"i": str(i), "fail": "yes" if i % 5 == 0 else "no"}) for i in range(23)],
        "endpoint string, parameter_key string, params map<string,string>",
    )
    out = fetch(requests, transport, FetchPolicy(), partitions=2, sleep=lambda s: None, clock=lambda: T0).collect()
    assert len(out) == 23
    failed = [r for r in out if not r.ok]
    assert len(failed) == 5 and all(r.attempts == 3 and r.http_status is None for r in failed)
    assert all(r.ok and r.attempts == 1 for r in out if r.ok)
