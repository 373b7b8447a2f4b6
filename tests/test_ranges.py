"""Running values and what is built on them, with keys that cross the edges of
many small ranges. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from finlake.operators import ranges, statements

DAY = dt.date(2026, 5, 4)


@pytest.fixture
def many_ranges(spark):
    """Keep Spark from joining small ranges to one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_totals_go_on_over_edges(spark, many_ranges):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.randrange(-9, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, at int, value bigint")
    assert ranges.sorted_ranges(df, ["key", "at"]).where("key = 'a'").select("_range").distinct().count() > 2
    got = {r["at"]: r["total"] for r in ranges.running_total(df, ["key"], ["at"], "value", "total").collect()}
    assert got == {at: sum(v for k, i, v in rows if k == key and i <= at) for key, at, _ in rows}


def test_a_hot_customer_is_settled_over_many_ranges(spark, many_ranges):
    rng = random.Random(5)
    entries = []
    for i in range(300):
        kind = rng.choice(["charge", "payment"])
        amount = rng.randrange(1, 900) * (1 if kind == "charge" else -1)
        entries.append((rng.choice(["hot", "hot", "hot", "cold", None]), "1", str(i), "1", kind, DAY + dt.timedelta(rng.randrange(9)), amount))
    schema = "codigo_cliente string, codigo_empresa string, numero_titulo string, parcela string, entry_type string, entry_date date, amount int"
    df = spark.createDataFrame(entries, schema).withColumn("amount", ranges.F.col("amount").cast("decimal(18,2)"))
    expected = []
    for customer in ("hot", "cold", None):
        sides = {"charge": [], "payment": []}
        for _, _, title, _, kind, _, amount in sorted((e for e in entries if e[0] == customer), key=lambda e: (e[5], e[2])):
            sides[kind] += [title] * abs(amount)
        # Unit by unit: the n-th unit paid settles the n-th unit charged.
        units = list(zip(sides["payment"], sides["charge"]))
        expected += [(customer, *pair, units.count(pair)) for pair in set(units)]
    got = [(r.codigo_cliente, r.payment_titulo, r.charge_titulo, int(r.amount)) for r in statements.payment_allocation(df).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
