"""Fetching API requests as a distributed table operation.

A request table (``endpoint``, ``parameter_key``, ``params``) goes in and a
response table comes out, one row per request, failures kept as rows. Each
partition opens one transport session and works through its requests with
a per-attempt timeout, retries with jittered exponential backoff, and a
pause after every batch of requests; the number of partitions caps how
many requests run at once across the cluster.

The transport is an argument: a factory called once per partition that
returns ``send(endpoint, params, timeout) -> (http_status, body)`` and
raises on transport errors. Credentials live inside the transport and never
become a column or part of an error text. :func:`http_transport` makes one for
the ERP's JSON services.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

RESPONSE_SCHEMA = (
    "endpoint string, parameter_key string, ok boolean, http_status int, attempts int, "
    "body string, error string, fetched_at timestamp"
)

REQUEST_SCHEMA = "endpoint string, parameter_key string, params map<string,string>"

Send = Callable[[str, dict, float], tuple]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and pacing rules of the fetch."""

    attempts: int = 3
    base_delay: float = 5.0
    max_delay: float = 60.0
    jitter_low: float = 0.5
    jitter_high: float = 1.5
    batch_size: int = 10
    batch_pause: float = 5.0
    timeout: float = 180.0

    def delay(self, attempt: int, rng: random.Random) -> float:
        """Wait before ``attempt`` (2, 3, …): min(base·2^(attempt−1), max) × U[low, high)."""
        return min(self.base_delay * 2 ** (attempt - 1), self.max_delay) * rng.uniform(self.jitter_low, self.jitter_high)


@dataclass(frozen=True)
class Service:
    """Where an endpoint is served; ``defaults`` is sent where a request has no
    parameters of its own."""

    path: str
    method: str = "POST"
    defaults: Mapping = field(default_factory=dict)


def http_transport(base_url: str, services: Mapping[str, Service], login: Callable[[], Mapping], open_url: Callable = urlopen) -> Callable[[], Send]:
    """A transport that sends each request to its service under ``base_url``.

    ``login`` returns ``username``, ``password`` and ``environment``. It is called
    once per partition, on the executor, so credentials read there from a secret
    store are never part of the job. They go along with every request: in the JSON
    body of a POST, in the query of a GET. A status other than 2xx is an answer,
    not an error, and an unknown endpoint fails its own request only.
    """
    if not base_url.startswith(("https://", "http://")):
        raise ValueError("base_url must start with https:// or http://")

    def transport() -> Send:
        own = login()
        # The field names are the service's, its spelling included.
        token = {"Username": own["username"], "Password": own["password"], "EnvironmentName": own["environment"]}

        def send(endpoint: str, params: dict, timeout: float) -> tuple[int, str]:
            if endpoint not in services:
                raise LookupError(f"no service for endpoint {endpoint}")
            service = services[endpoint]
            payload = {"AutheticationToken": token, "Data": params or dict(service.defaults)}
            url, body = f"{base_url.rstrip('/')}/{service.path.lstrip('/')}", None
            if service.method.upper() == "GET":
                url += "?" + urlencode({name: json.dumps(value) for name, value in payload.items()})
            else:
                body = json.dumps(payload).encode()
            headers = {"Content-Type": "application/json", "Accept": "application/json"}
            try:
                answer = open_url(Request(url, body, headers, method=service.method.upper()), timeout=timeout)
            except HTTPError as err:
                answer = err
            with answer:
                return answer.status, answer.read().decode(answer.headers.get_content_charset() or "utf-8", "replace")

        return send

    return transport


def retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def send_with_retries(send: Send, endpoint: str, params: dict, policy: FetchPolicy, sleep: Callable[[float], None], rng: random.Random) -> dict:
    """One request under the policy; returns the response row (without keys)."""
    status, body, error = None, None, None
    attempt = 0
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            sleep(policy.delay(attempt, rng))
        try:
            status, body = send(endpoint, params, policy.timeout)
            error = None if 200 <= (status or 0) < 300 else f"HTTP {status}"
        except Exception as err:
            status, body, error = None, None, f"{type(err).__name__}: {err}"
        if error is None or not retryable(status):
            break
    return {"ok": error is None, "http_status": status, "attempts": attempt, "body": body, "error": error}


def fetch(
    requests: DataFrame,
    transport: Callable[[], Send],
    policy: FetchPolicy = FetchPolicy(),
    partitions: int = 1,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
    seed: int | None = None,
) -> DataFrame:
    """Send every request of ``requests`` and return the response table.

    ``partitions`` tasks run at once at most, each with its own session and
    pacing, so the request rate is bounded by partitions × per-task rate.
    Since sending has side effects, callers land the result once (write it)
    before deriving anything from it.
    """

    # Ship this module's code with the task so executors need only PySpark.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport()
        rng = random.Random(seed)
        sent = 0
        for batch in batches:
            rows = []
            for endpoint, key, params in zip(batch["endpoint"], batch["parameter_key"], batch["params"]):
                if sent and sent % policy.batch_size == 0:
                    sleep(policy.batch_pause)
                outcome = send_with_retries(send, endpoint, _as_dict(params), policy, sleep, rng)
                sent += 1
                rows.append({"endpoint": endpoint, "parameter_key": key, **outcome, "fetched_at": clock()})
            yield pd.DataFrame(rows, columns=["endpoint", "parameter_key", "ok", "http_status", "attempts", "body", "error", "fetched_at"]).astype(
                {"http_status": "Int32", "attempts": "Int32"}
            )

    return requests.select("endpoint", "parameter_key", "params").repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)


def plan_requests(requests: DataFrame, path: str, per_batch: int = 1000) -> None:
    """Write planned requests for :func:`fetch_planned`, ``per_batch`` to a file."""
    requests.select("endpoint", "parameter_key", "params").write.option("maxRecordsPerFile", per_batch).parquet(path)


def fetch_planned(spark: SparkSession, plan: str, landed: str, checkpoint: str, transport: Callable[[], Send], **settings) -> DataFrame:
    """Send the planned requests under ``plan`` batch by batch and land the
    responses under ``landed``; returns all of them.

    Each file of the plan is one batch of a stream, whose checkpoint keeps the
    batches that have landed. Started again after a stop, only requests of the
    unfinished batch are sent a second time; files added to the plan meanwhile are
    fetched too. ``settings`` go to :func:`fetch`.
    """
    files = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(plan)
    stream = fetch(files, transport, **settings).writeStream.option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start(landed, format="parquet").awaitTermination()
    return spark.read.schema(RESPONSE_SCHEMA).parquet(landed)


def _as_dict(params) -> dict:
    if params is None:
        return {}
    if isinstance(params, dict):
        return params
    return dict(params)
