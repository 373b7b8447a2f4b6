"""Alerts for endpoints that stop delivering.

The state of an endpoint is the list of its spells: stretches of successes without
a silence between them. A success extends, joins or adds a spell, whenever it
arrives, so a late one corrects the silence into which it falls. A timer raises the
alert for the silence after the last spell once its time has passed; time is that of
the watch, not of the responses, so none of them is ever too late.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from finlake.operators.payloads import latest_per_key, with_payload
from finlake.streaming.streams import overwrite_batch

# Changes to silences: ``resumed_at`` is null while a silence lasts, and one that a
# late response removed is withdrawn.
CHANGES_SCHEMA = "endpoint string, last_success timestamp, resumed_at timestamp, withdrawn boolean"
STATE_SCHEMA = "spells array<bigint>, raised boolean"
# How far the watch's time runs behind its clock.
DELAY = dt.timedelta(seconds=1)


def add_success(spells: list[tuple[int, int]], time: int, most: int) -> None:
    """Put a success into sorted ``spells`` of (first, last) times, joining those
    no more than ``most`` apart."""
    at = bisect.bisect(spells, (time, time))
    first = last = time
    if at and time - spells[at - 1][1] <= most:
        at -= 1
        first, last = spells[at][0], max(time, spells[at][1])
        del spells[at]
    if at < len(spells) and spells[at][0] - last <= most:
        last = spells[at][1]
        del spells[at]
    spells.insert(at, (first, last))


def silences(spells: list[tuple[int, int]], raised: bool) -> dict[int, int | None]:
    """When each silence began and ended, the one after the last spell if raised."""
    found: dict[int, int | None] = {before[1]: after[0] for before, after in zip(spells, spells[1:])}
    return found | {spells[-1][1]: None} if raised else found


def silence_changes(watched: DataFrame, silence: dt.timedelta) -> DataFrame:
    """Silences that begin, end or turn out wrong, from a stream of ``endpoint``,
    ``fetched_at`` (a success, or null) and ``watched_at`` (the time of the watch)."""
    most = int(silence / dt.timedelta(microseconds=1))

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        flat, raised = state.get if state.exists else ([], False)
        spells = list(zip(flat[::2], flat[1::2]))
        before = silences(spells, raised)
        for batch in batches:
            for time in batch["micros"].dropna().astype("int64").unique():
                add_success(spells, int(time), most)
        if not spells:
            return
        alert_at, now = spells[-1][1] + most, state.getCurrentWatermarkMs()
        raised = alert_at < now * 1000
        state.update(([time for spell in spells for time in spell], raised))
        if not raised:
            state.setTimeoutTimestamp(max(alert_at // 1000, now))
        after = silences(spells, raised)
        changed = [(start, end, False) for start, end in after.items() if start not in before or before[start] != end]
        changed += [(start, None, True) for start in before if start not in after]
        if changed:
            rows = pd.DataFrame(changed, columns=["last_success", "resumed_at", "withdrawn"])
            for column in ("last_success", "resumed_at"):
                rows[column] = pd.to_datetime(rows[column].astype("Int64"), unit="us", utc=True)
            yield rows.assign(endpoint=key[0])[["endpoint", "last_success", "resumed_at", "withdrawn"]]

    keyed = watched.withWatermark("watched_at", f"{DELAY.total_seconds():.0f} seconds")
    successes = keyed.select("endpoint", F.unix_micros("fetched_at").alias("micros"), "watched_at").groupBy("endpoint")
    return successes.applyInPandasWithState(watch, CHANGES_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)


def silence_stream(
    responses: DataFrame,
    changes_path: str,
    checkpoint: str,
    until: dt.datetime | None = None,
    clock: DataFrame | None = None,
    silence: dt.timedelta = dt.timedelta(hours=24),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch a stream of responses for silences, adding changes to ``changes_path``.

    Without ``until`` the watch follows the wall clock. ``clock``, a stream with a
    column ``watched_at`` such as Spark's ``rate`` source gives, lets time pass
    while no endpoint at all delivers. With ``until``, landed responses are watched
    as of that time, and later ones don't count.
    """
    counted = responses if until is None else responses.where(F.col("fetched_at") <= F.lit(until))
    now: Column = F.current_timestamp() if until is None else F.lit(until + DELAY).cast("timestamp")
    succeeded = F.when(F.col("succeeded"), F.col("fetched_at"))
    watched = with_payload(counted).select("endpoint", succeeded.alias("fetched_at"), now.alias("watched_at"))
    if clock is not None:
        watched = watched.unionByName(clock.select("watched_at"), allowMissingColumns=True)
    writer = silence_changes(watched, silence).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, batch_id: overwrite_batch(batch, changes_path, batch_id)).trigger(**(trigger or {"availableNow": True})).start()


def silence_alerts(changes: DataFrame, silence: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """The silences as they stand after all ``changes``."""
    latest = latest_per_key(changes, ["endpoint", "last_success"], ["batch_id"], ["resumed_at", "withdrawn"]).where("not withdrawn")
    alert_at = (F.col("last_success") + F.lit(silence)).alias("alert_at")
    return latest.select("endpoint", "last_success", alert_at, "resumed_at")
