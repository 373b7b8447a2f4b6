"""Running values over sorted rows, however many of them share a key.

A window over a key orders all its rows in one task. Here the rows are cut into
sorted ranges of about equal size instead, each small enough for a task. Windows
run within a range; what a row needs from earlier ranges of its key is carried
over in one summary row per key and range.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.session import run_folder

RANGE = "_range"


def sorted_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with the number of their range, ranges following ``order``.

    Equal rows in ``order`` share a range. The ranges are written once, so a
    task that is repeated finds the same ones.
    """
    path = os.path.join(run_folder(df.sparkSession, "ranges"), "rows")
    ranged = df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: dict[str, str], combine: Callable[[str], Column], join: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add, per ``{name: column}``, the aggregate ``combine`` of the column over
    the rows of the same ``keys`` up to and including this one by ``order``.

    ``join`` puts the aggregates of two runs of rows together; either may be
    null. Null keys are equal.
    """
    ranged = sorted_ranges(df, [*keys, *order])
    summaries = ranged.groupBy(*keys, RANGE).agg(*[combine(column).alias(name) for name, column in columns.items()])
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(*keys, RANGE, F.count(F.lit(1)).over(earlier).alias("_ranges"), *[combine(name).over(earlier).alias(name) for name in columns])
    # Only a key that goes on over an edge has an earlier range: at most one per edge.
    carried = carried.where("_ranges > 0")
    same = [F.col(f"r.`{c}`").eqNullSafe(F.col(f"c.`{c}`")) for c in [*keys, RANGE]]
    within = Window.partitionBy(*[f"r.{c}" for c in [*keys, RANGE]]).orderBy(*[f"r.{c}" for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    values = [join(F.col(f"c.`{name}`"), combine(f"r.{column}").over(within)).alias(name) for name, column in columns.items()]
    return ranged.alias("r").join(carried.alias("c"), same, "left").select(*[f"r.`{c}`" for c in df.columns], *values)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row. Rows of
    a key must differ in ``order``."""
    return running(df, keys, order, {name: value}, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def running_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Add the greatest value so far of each column of ``{name: column}``."""
    return running(df, keys, order, columns, F.max, F.greatest)
