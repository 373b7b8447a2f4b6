"""A store of response bodies that keeps each distinct body once.

``bodies`` holds every distinct body under its digest, the SHA-256 of its bytes;
``responses`` holds one row per response with the digest of its body.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BODIES = "digest string, body string"
RESPONSES = "response_id bigint, fetched_at timestamp, digest string"


def stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(os.path.join(store, name))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def store_responses(responses: DataFrame, store: str) -> None:
    """Add responses to the store.

    New bodies are written first, then the responses that hold them. After a stop
    at any point, storing the same responses again adds what is missing and
    nothing else. One job at a time may write to a store.
    """
    spark = responses.sparkSession
    digested = responses.withColumn("digest", F.sha2(F.col("body").cast("binary"), 256))
    bodies = digested.where("digest is not null").select("digest", "body").dropDuplicates(["digest"])
    new_bodies = bodies.join(stored(spark, store, "bodies", BODIES).select("digest"), "digest", "left_anti")
    new_bodies.write.mode("append").parquet(os.path.join(store, "bodies"))
    rows = digested.select("response_id", "fetched_at", "digest")
    new_rows = rows.join(stored(spark, store, "responses", RESPONSES).select("response_id"), "response_id", "left_anti")
    new_rows.write.mode("append").parquet(os.path.join(store, "responses"))


def read_responses(spark: SparkSession, store: str) -> DataFrame:
    """Every stored response with its body as landed, and the bytes it added:
    the size of its body for the first response that holds it, else 0."""
    rows = stored(spark, store, "responses", RESPONSES)
    firsts = rows.where("digest is not null").groupBy("digest").agg(F.min(F.struct("fetched_at", "response_id"))["response_id"].alias("first_id"))
    bodies = stored(spark, store, "bodies", BODIES).join(firsts, "digest")
    added = F.when(F.col("response_id") == F.col("first_id"), F.octet_length("body")).otherwise(0).cast("bigint")
    return rows.join(bodies, "digest", "left").select("response_id", "digest", "body", added.alias("added_bytes"))
