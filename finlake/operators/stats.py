"""Distributed statistics that stay exact without gathering a whole group
into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def magnitude(value: str) -> Column:
    """A bucket for numbers of any size: a sixteenth of a factor of two wide."""
    return F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * 16)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Exact median of ``value`` per ``keys``: the middle value, or the mean of
    the two middle values.

    Two passes of counts replace a per-group sort. First every value is
    counted into its ``bucket``, which must not fall as values rise, and the running counts over the
    (few) buckets of a group locate the one or two buckets holding the middle
    ranks; then only the values of those buckets are counted by distinct value
    to read off the middle ones. Both passes aggregate map-side, so a group
    holding a third of the rows still costs one partial row per task and
    bucket.
    """
    keys = list(keys)
    bucket = bucket.alias("_bucket")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_bucket = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = per_bucket.withColumn("_hi", F.sum("_c").over(by_bucket)).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    targets = sizes.select(*keys, ((F.col("_n") + 1) / 2).cast("long").alias("_r1"), (F.col("_n") / 2).cast("long").alias("_r2"))
    targets = targets.withColumn("_r2", F.col("_r2") + 1)
    hit = ranged.join(targets, keys).where(F.col("_r1").between(F.col("_lo"), F.col("_hi")) | F.col("_r2").between(F.col("_lo"), F.col("_hi")))
    candidates = df.select(*keys, value, bucket).join(hit.select(*keys, "_bucket", "_lo", "_r1", "_r2"), [*keys, "_bucket"])
    per_value = candidates.groupBy(*keys, "_bucket", "_lo", "_r1", "_r2", value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = per_value.withColumn("_vhi", F.col("_lo") - 1 + F.sum("_c").over(by_value)).withColumn("_vlo", F.col("_vhi") - F.col("_c") + 1)
    v1 = F.max(F.when(F.col("_r1").between(F.col("_vlo"), F.col("_vhi")), F.col(value)))
    v2 = F.max(F.when(F.col("_r2").between(F.col("_vlo"), F.col("_vhi")), F.col(value)))
    return located.groupBy(*keys).agg(((v1 + v2) / 2).alias("median"))
