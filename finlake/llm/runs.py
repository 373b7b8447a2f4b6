"""Counts of keys kept as sorted runs on levels, as in a log-structured merge tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.tables import remove_landed
from finlake.session import run_folder


class SortedRuns:
    """Counts of 64-bit keys that grow by batches.

    Each batch becomes a run: a Parquet folder of ``key`` and ``n``, dealt out
    and sorted by key. Two runs on one level merge into one on the next, so n
    batches leave at most log2(n) + 1 runs and every row is rewritten log2(n)
    times. Runs lie in the shared folder and outlive lost executors.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.levels: dict[int, str] = {}

    def add(self, counts: DataFrame) -> None:
        """Add a batch of ``key`` and ``n``, one row per key."""
        run, level = self._write(counts), 0
        while level in self.levels:
            merged = [self.levels.pop(level), run]
            run = self._write(self._summed(merged))
            for path in merged:
                remove_landed(self.spark, path)
            level += 1
        self.levels[level] = run

    def totals(self) -> DataFrame:
        """``key`` and its count ``n`` over all runs."""
        if not self.levels:
            return self.spark.createDataFrame([], "key long, n long")
        return self._summed(list(self.levels.values()))

    def _summed(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("key long, n long").parquet(*paths)
        return runs if len(paths) == 1 else runs.groupBy("key").agg(F.sum("n").alias("n"))

    def _write(self, counts: DataFrame) -> str:
        path = run_folder(self.spark, f"{self.name}-run")
        counts.select("key", F.col("n").cast("long").alias("n")).sortWithinPartitions("key").write.parquet(path)
        return path

