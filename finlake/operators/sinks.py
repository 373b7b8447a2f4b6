"""Writing Bronze and Silver tables: catalog appends with schema evolution,
partitioned writes, explicit overwrites, Parquet folders and the raw archive.

A failed write always raises, leaves what was there before readable, and never
falls back to another write mode.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finlake.functions.values import utc_date
from finlake.session import run_folder

SNAPSHOT = "_snapshot"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a layer database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def append_evolve(
    spark: SparkSession, df: DataFrame, database: str, table: str, location: str | None = None, table_format: str = "parquet"
) -> None:
    """Append ``df`` to ``database.table``, creating both when absent.

    Columns new to the table are added first (``ALTER TABLE … ADD COLUMNS``)
    so earlier rows read them as null; columns the batch lacks are written as
    null. The batch is then aligned to the table's column order and appended.
    A batch with new columns is computed and written aside before the table is
    altered, so one that fails leaves rows and columns as they were.
    """
    ensure_database(spark, database, location)
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        df.write.format(table_format).mode("append").saveAsTable(name)
        return
    existing = spark.table(name).schema
    known = {f.name.lower() for f in existing}
    added = [f for f in df.schema if f.name.lower() not in known]
    staged = None
    if added:
        types = {f.name.lower(): f.dataType for f in existing}
        staged = run_folder(spark, f"append-{table}")
        df.select(*[F.col(f"`{c}`").cast(types.get(c.lower(), df.schema[c].dataType)) for c in df.columns]).write.parquet(staged)
        df = spark.read.parquet(staged)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    target = spark.table(name).schema
    present = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(f"`{present[f.name.lower()]}`").cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target
        ]
    )
    aligned.write.mode("append").insertInto(name)
    if staged:
        remove_folder(spark, staged)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling function made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def overwrite_table(
    spark: SparkSession, df: DataFrame, database: str, table: str, location: str | None = None, table_format: str = "parquet"
) -> None:
    """Replace a catalog table's contents; only ever called on request.

    The rows go to a new folder beside the database's tables, and the table moves
    there once they are complete: until then, and after a failed write, it holds
    its old rows.
    """
    ensure_database(spark, database, location)
    name = f"`{database}`.`{table}`"
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    df.write.format(table_format).save(folder)
    exists = spark.catalog.tableExists(f"{database}.{table}")
    if exists and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        return
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {table_format} LOCATION '{folder}'")


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    Rows are gathered by partition value, so each partition gets few files;
    adaptive execution splits a value that holds most rows over many tasks.
    """
    (
        df.hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned folder with an explicit schema, so partition values
    such as ``0702`` keep their text instead of being inferred as numbers."""
    return spark.read.schema(schema).parquet(path)


def parquet_append(df: DataFrame, path: str, run_ts: dt.datetime) -> bool:
    """Append a non-empty batch to ``path`` with ``_ingestion_ts_utc``, the
    run time as ISO text. Returns whether anything was written."""
    if df.isEmpty():
        return False
    stamp = run_ts.replace(tzinfo=None).isoformat()
    df.withColumn("_ingestion_ts_utc", F.lit(stamp)).write.mode("append").parquet(path)
    return True


def parquet_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot kept under ``path`` and return it read back.

    The snapshot is one partition, which Spark replaces when all new files are
    written, so a failed write leaves the old one readable.
    """
    counted = Observation()
    rows = df.observe(counted, F.count(F.lit(1)).alias("rows")).withColumn(SNAPSHOT, F.lit("current"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT).parquet(path)
    if not counted.get["rows"]:
        # Without rows no partition was written: the old one is emptied.
        df.limit(0).write.mode("overwrite").parquet(snapshot_folder(path))
    return df.sparkSession.read.schema(df.schema).parquet(snapshot_folder(path))


def snapshot_folder(path: str) -> str:
    """Where the files of the snapshot under ``path`` lie."""
    return f"{path}/{SNAPSHOT}=current"


def archive_raw(responses: DataFrame, path: str) -> None:
    """Append landed responses unchanged, partitioned by ``ingest_date``
    (the UTC date of ``fetched_at``)."""
    dated = responses.withColumn("ingest_date", utc_date("fetched_at"))
    dated.sortWithinPartitions("ingest_date").write.mode("append").partitionBy("ingest_date").parquet(path)


def expired_partitions(archive: DataFrame, as_of: dt.date, retention_months: int = 2) -> DataFrame:
    """Archive partitions older than the retention at ``as_of``, with their
    response count and body length; nothing is deleted."""
    cutoff = F.add_months(F.lit(as_of), -retention_months)
    old = archive.where(F.col("ingest_date") < cutoff)
    return old.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("responses"), F.coalesce(F.sum(F.length("body")), F.lit(0)).cast("bigint").alias("bytes_body")
    )
