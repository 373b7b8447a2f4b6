"""Failed writes leave what was there before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finlake.operators.sinks import append_evolve, overwrite_table, parquet_snapshot, snapshot_folder


def failing(df):
    """The rows of ``df``, whose computation fails on the executors."""
    return df.withColumn("id", F.when(F.col("id") >= 0, F.raise_error(F.lit("no disk"))).otherwise(F.col("id")))


def test_a_failed_append_leaves_rows_and_columns(spark, tmp_path):
    rows = spark.range(3)
    append_evolve(spark, rows, "safe_sinks", "appended", str(tmp_path))
    with pytest.raises(Exception, match="no disk"):
        append_evolve(spark, failing(rows.withColumn("added", F.lit(1))), "safe_sinks", "appended", str(tmp_path))
    table = spark.table("safe_sinks.appended")
    assert table.columns == ["id"] and table.count() == 3
    append_evolve(spark, rows.withColumn("added", F.lit(1)), "safe_sinks", "appended", str(tmp_path))
    assert spark.table("safe_sinks.appended").groupBy("added").count().orderBy("added").collect() == [(None, 3), (1, 3)]


def test_a_failed_overwrite_leaves_the_table(spark, tmp_path):
    rows = spark.range(3)
    overwrite_table(spark, rows, "safe_sinks", "replaced", str(tmp_path))
    for batch in (rows, rows.withColumn("other", F.lit("x"))):
        with pytest.raises(Exception, match="no disk"):
            overwrite_table(spark, failing(batch), "safe_sinks", "replaced", str(tmp_path))
        assert spark.table("safe_sinks.replaced").count() == 3
    overwrite_table(spark, spark.range(2), "safe_sinks", "replaced", str(tmp_path))
    assert spark.table("safe_sinks.replaced").count() == 2
    overwrite_table(spark, rows.withColumn("other", F.lit("x")), "safe_sinks", "replaced", str(tmp_path))
    assert spark.table("safe_sinks.replaced").columns == ["id", "other"]


def test_a_failed_snapshot_leaves_the_old_one(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    assert parquet_snapshot(spark.range(3), path).count() == 3
    with pytest.raises(Exception, match="no disk"):
        parquet_snapshot(failing(spark.range(5)), path)
    assert spark.read.parquet(snapshot_folder(path)).count() == 3
    assert parquet_snapshot(spark.range(4), path).count() == 4
    assert parquet_snapshot(spark.range(0), path).count() == 0
