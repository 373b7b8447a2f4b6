"""Fetching that goes on after a stop, and requests over HTTP. Transports and
answers are made up for the tests."""

from __future__ import annotations

import io
import json
import os
from collections import Counter
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from finlake.sources.api import FetchPolicy, Service, fetch, fetch_planned, http_transport, plan_requests


def test_only_the_unfinished_batch_is_sent_again(spark, tmp_path):
    sent, broken = str(tmp_path / "sent"), str(tmp_path / "broken")
    plan, landed, checkpoint = (str(tmp_path / name) for name in ("plan", "landed", "checkpoint"))
    requests = spark.createDataFrame([("e", str(i), {"n": str(i)}) for i in range(12)], "endpoint string, parameter_key string, params map<string,string>")
    plan_requests(requests.coalesce(1), plan, per_batch=4)

    def transport():
        def send(endpoint, params, timeout):
            with open(sent, "a") as log:
                log.write(params["n"] + "\n")
            if os.path.exists(broken) and params["n"] == "6":
                # Ends the task, as a lost executor does; errors of the transport would be kept as rows.
                raise SystemExit("stopped")
            return 200, params["n"]

        return send

    open(broken, "w").close()
    with pytest.raises(Exception):
        fetch_planned(spark, plan, landed, checkpoint, transport)
    before = Counter(open(sent).read().split())
    os.remove(broken)
    responses = fetch_planned(spark, plan, landed, checkpoint, transport)
    assert sorted(int(r.body) for r in responses.collect()) == list(range(12))
    again = Counter(open(sent).read().split()) - before
    unfinished = {n for n in map(str, range(12)) if n in before and n in again}
    assert "6" in unfinished and len(unfinished) <= 4 and sum(again.values()) + len(before) - len(unfinished) == 12
    fetch_planned(spark, plan, landed, checkpoint, transport)
    assert Counter(open(sent).read().split()) == before + again


def test_requests_over_http_carry_login_and_data(spark):
    # The login and the service are made up; the answer repeats what was sent.
    def open_url(request, timeout):
        if request.full_url.endswith("/broken"):
            raise HTTPError(request.full_url, 503, "busy", Message(), io.BytesIO(b"try later"))
        query = {k: json.loads(v[0]) for k, v in parse_qs(urlsplit(request.full_url).query).items()}
        answer = io.BytesIO(json.dumps([request.method, request.full_url.split("?")[0], json.loads(request.data or "null") or query, timeout]).encode())
        answer.status, answer.headers = 200, Message()
        return answer

    services = {"titles": Service("/api/titles", defaults={"Page": "1"}), "codes": Service("api/codes", "GET"), "broken": Service("broken")}
    login = {"username": "made-up", "password": "secret é&=", "environment": "TEST"}
    transport = http_transport("https://erp.invalid/", services, lambda: login, open_url)
    rows = [("titles", "a", {"Day": "2024-01-02"}), ("titles", "b", None), ("codes", "c", {"Code": "ç 1"}), ("broken", "d", None), ("other", "e", None)]
    requests = spark.createDataFrame(rows, "endpoint string, parameter_key string, params map<string,string>")
    got = {r.parameter_key: r for r in fetch(requests, transport, FetchPolicy(attempts=2), sleep=lambda seconds: None).collect()}

    token = {"Username": "made-up", "Password": "secret é&=", "EnvironmentName": "TEST"}
    sent = {key: json.loads(got[key].body) for key in "abc"}
    assert sent["a"] == ["POST", "https://erp.invalid/api/titles", {"AutheticationToken": token, "Data": {"Day": "2024-01-02"}}, 180.0]
    assert sent["b"][2]["Data"] == {"Page": "1"}
    assert sent["c"] == ["GET", "https://erp.invalid/api/codes", {"AutheticationToken": token, "Data": {"Code": "ç 1"}}, 180.0]
    assert (got["d"].ok, got["d"].http_status, got["d"].attempts, got["d"].body) == (False, 503, 2, "try later")
    assert not got["e"].ok and "secret" not in got["e"].error + got["d"].error


def test_only_web_addresses_are_taken():
    with pytest.raises(ValueError):
        http_transport("file:///etc", {}, dict)
