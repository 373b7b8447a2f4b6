"""Comparing each load with the one before from small summaries.

A load keeps its row counts and a quantile sketch of its values. Sketches of the
parts of a load merge, so a load may arrive in several runs, and a new load is
compared without reading the rows of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.values import PLAIN_NUMBER, utc_date

SUMMARY_SCHEMA = "load string, rows bigint, unusable bigint, sketch binary, run string"
# Items a sketch keeps: ranks are right to about 0.2 percent.
SKETCH_SIZE = 2000
# Points at which two distributions are compared: steps of 0.25 percent.
POINTS = 400


def summarize_loads(extract: DataFrame) -> DataFrame:
    """Per load (UTC month of extraction): rows, rows whose amount is not plain
    number text, and a sketch of the amounts."""
    amount = F.when(F.col("valorFatura").rlike(PLAIN_NUMBER), F.col("valorFatura").try_cast("double"))
    rows = extract.select(F.date_format(utc_date("dataExtracao"), "yyyy-MM").alias("load"), amount.alias("amount"))
    return rows.groupBy("load").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNull()).alias("unusable"),
        F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch"),
    )


def store_summaries(extract: DataFrame, path: str, run: str) -> None:
    """Add the summaries of the rows that ``run`` loaded. A repeated run
    replaces what it stored before."""
    parts = summarize_loads(extract).withColumn("run", F.lit(run))
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per load, its parts merged."""
    parts = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    return parts.groupBy("load").agg(
        F.sum("rows").alias("rows"), F.sum("unusable").alias("unusable"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )


def greatest_distance(a: Column, b: Column) -> Column:
    """The largest difference between the shares of two distributions at or
    below any value, both given by ``POINTS`` quantiles at even steps."""

    def share(points: Column, value: Column) -> Column:
        return F.size(F.filter(points, lambda p: p <= value)) / F.lit(float(POINTS))

    return F.array_max(F.transform(F.array_distinct(F.concat(a, b)), lambda value: F.abs(share(a, value) - share(b, value))))


def load_drift(summaries: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Each load against the latest earlier one that has amounts: the greatest
    distance between their distributions, and whether it exceeds ``threshold``."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    points = F.when(F.col("rows") > F.col("unusable"), F.kll_sketch_get_quantile_double("sketch", ranks))
    known = F.when(F.col("points").isNotNull(), F.struct("load", "points"))
    # One row per month, so a single ordered window over them is small.
    earlier = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    compared = summaries.withColumn("points", points).withColumn("before", F.last(known, ignorenulls=True).over(earlier))
    distance = greatest_distance(F.col("points"), F.col("before.points"))
    return compared.select(
        "load", "rows", "unusable", F.col("before.load").alias("previous_load"), distance.alias("distance"),
        F.coalesce(distance > threshold, F.lit(False)).alias("drifted"),
    )
