"""Checks that are declared with the data.

A lake folder holds its tables and, under ``descriptors``, a JSON description of
each: the endpoint it comes from, how fresh that must be, and per column the type
and checks. Checking reads the descriptions, so a table with a new one is checked
without a change here.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators.monitoring import freshness_check
from finlake.operators.sinks import parquet_snapshot, snapshot_folder

DESCRIPTORS = "descriptors"


def publish_table(df: DataFrame, lake: str, table: str, descriptor: dict) -> None:
    """Write a table into the lake, and its descriptor beside it."""
    parquet_snapshot(df, os.path.join(lake, table))
    text = df.sparkSession.createDataFrame([(json.dumps(descriptor),)], "value string")
    text.coalesce(1).write.mode("overwrite").text(os.path.join(lake, DESCRIPTORS, f"table={table}"))


def read_descriptors(spark: SparkSession, lake: str) -> dict[str, dict]:
    """The descriptor of each table in the lake."""
    files = spark.read.schema("value string, table string").option("wholetext", True).text(os.path.join(lake, DESCRIPTORS))
    return {row.table: json.loads(row.value) for row in files.collect()}


def violations(check: str, column: str) -> Column:
    """How many rows break a check of a column."""
    value = F.col(f"`{column}`")
    if check == "not_null":
        return F.count_if(value.isNull())
    if check == "unique":
        return F.count(value) - F.count_distinct(value)
    if check == "non_negative":
        return F.count_if(value < 0)
    raise ValueError(f"unknown check {check} of column {column}")


def table_checks(table: DataFrame, name: str, columns: dict[str, dict]) -> DataFrame:
    """Every declared check of one table, computed in one pass. Of a missing
    column only the type is checked."""
    types = dict(table.dtypes)
    checks = [("type", column, F.count_if(F.lit(False)) + int(types.get(column) != declared["type"])) for column, declared in columns.items()]
    checks += [(c, column, violations(c, column)) for column, declared in columns.items() if column in types for c in declared.get("checks", [])]
    counts = table.agg(*[count.alias(str(i)) for i, (_, _, count) in enumerate(checks)])
    rows = [
        F.struct(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.col(str(i)).cast("bigint").alias("violations"))
        for i, (check, column, _) in enumerate(checks)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("row")).select("row.*")


def declared_checks(spark: SparkSession, lake: str, responses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Violations of every check declared for the tables of the lake. A table is
    fresh when its source delivered within the declared hours before ``as_of``."""
    described = read_descriptors(spark, lake)
    newest = {row.endpoint: row.age_hours for row in freshness_check(responses, as_of).collect()}
    late = []
    results = None
    for name, descriptor in sorted(described.items()):
        age = newest.get(descriptor["source"])
        late.append((name, "freshness", None, int(age is None or age > descriptor["freshness_hours"])))
        checks = table_checks(spark.read.parquet(snapshot_folder(os.path.join(lake, name))), name, descriptor["columns"])
        results = checks if results is None else results.unionByName(checks)
    freshness = spark.createDataFrame(late, "table_name string, check_name string, column_name string, violations bigint")
    results = freshness if results is None else results.unionByName(freshness)
    return results.withColumn("passed", F.col("violations") == 0)
