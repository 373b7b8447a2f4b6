"""Exact top-k inner-product search by columnar branch and bound.

Vectors lie in blocks, one dimension after another. A query adds up its scores
a few dimensions at a time; what the other dimensions can still add is bounded
by the lengths of the remaining parts of both vectors, and candidates that can
no longer reach the k best are dropped before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.sources.tables import read_table

BLOCK_ROWS = 4096
STEP = 8
# Blocks of candidates that share one copy of the queries.
GROUP_BLOCKS = 4
_BLOCK = "width int, ids binary, columns binary"


def scaled_integers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component x; null if the vector is null or
    holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k rows with the highest inner product for every query row.

    ``vector`` holds long integers; sums must stay below 2**53. ``is_query``
    picks the queries among the rows; a query's own id is no candidate. Rows
    whose id or vector is null take no part, and vectors are only compared with
    vectors as long as they are. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id.

    Blocks of queries meet blocks of candidates, each pair in its own step, and
    a pair passes on k rows a query at most. Candidate blocks are dealt into
    groups, each of which gets its own copy of the query blocks, so vectors of
    one width spread over all tasks.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query")).where("id is not null and vector is not null")
    parts = max(1, -(-rows.count() // BLOCK_ROWS))
    candidates = rows.select("id", "vector").repartition(parts).mapInArrow(_pack, _BLOCK)
    queries = rows.where("is_query").select("id", "vector").repartition(max(1, parts // 64)).mapInArrow(_pack, _BLOCK)
    groups = -(-parts // GROUP_BLOCKS)
    every_group = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part")
    queries = queries.select("width", every_group, F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"))
    candidates = candidates.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups).cast("long")))
    keys = ["width", "part"]
    pairs = candidates.repartition(groups, *keys).join(queries.repartition(groups, *keys), keys)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, columns = _unpack(batch["ids"][i], batch["columns"][i])
                query_ids, query_columns = _unpack(batch["query_ids"][i], batch["query_columns"][i])
                yield search_block(ids, columns, query_ids, query_columns, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_block(ids: np.ndarray, columns: np.ndarray, query_ids: np.ndarray, query_columns: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best candidates of one block for each query of one block.

    ``columns`` and ``query_columns`` have one row per dimension.
    """
    width = len(columns)
    order = np.argsort(-np.abs(columns).sum(axis=1), kind="stable")
    columns, query_columns = columns[order].astype(np.float64), query_columns[order].astype(np.float64)
    cuts = [*range(0, width, STEP), width]
    # Length of what lies from each cut on, for candidates and for queries.
    rest = [np.sqrt((columns[cut:] ** 2).sum(axis=0)) for cut in cuts]
    query_rest = [np.sqrt((query_columns[cut:] ** 2).sum(axis=0)) for cut in cuts]
    out_query, out_id, out_score = [], [], []
    for q, query_id in enumerate(query_ids):
        left = np.flatnonzero(ids != query_id)
        score = np.zeros(len(left))
        for step in range(len(cuts) - 1):
            score = score + query_columns[cuts[step] : cuts[step + 1], q] @ columns[cuts[step] : cuts[step + 1], left]
            if len(left) > k:
                slack = rest[step + 1][left] * query_rest[step + 1][q]
                kth = np.partition(score - slack, len(left) - k)[len(left) - k]
                # Scores are integers, so rounding of the bounds stays below 1.
                stays = score + slack + 1 >= kth
                left, score = left[stays], score[stays]
        first = np.lexsort((ids[left], -score))[:k]
        out_query.append(np.full(len(first), query_id))
        out_id.append(ids[left][first])
        out_score.append(score[first].astype(np.int64))
    parts = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (out_query, out_id, out_score)]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in parts], names=["query_id", "vec_id", "score"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``BLOCK_ROWS`` vectors of equal width, dimension by dimension."""
    for batch in batches:
        widths = batch["vector"].value_lengths().to_numpy()
        for width in np.unique(widths):
            same = batch.take(pa.array(np.flatnonzero(widths == width)))
            for start in range(0, same.num_rows, BLOCK_ROWS):
                block = same.slice(start, BLOCK_ROWS)
                rows = block["vector"].flatten().to_numpy().reshape(block.num_rows, width)
                values = [block["id"].to_numpy().tobytes(), np.ascontiguousarray(rows.T).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), *[pa.array([v], pa.binary()) for v in values]], names=["width", "ids", "columns"])


def _unpack(ids: pa.Scalar, columns: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_py(), np.int64)
    return ids, np.frombuffer(columns.as_py(), np.int64).reshape(-1, len(ids))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", scaled_integers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)
