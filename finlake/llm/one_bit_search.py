"""Nearest neighbours by randomly rotated one-bit codes.

Every vector, seen from a common centre, is rotated at random and kept as one
bit a dimension and two numbers. A query estimates its distance to all vectors
from these, with an error bound, and reads the original vectors only where the
bound leaves a place among its nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.sources.tables import read_table

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
# Groups of candidates at most; each gets a copy of all queries.
MOST_GROUPS = 1000
# Vectors, chosen by a hash of their id, that give the centre and a first bound
# for every query. Only speed depends on them.
SAMPLE_ROWS = 1024
# Standard errors that an estimate is trusted to keep within.
CERTAINTY = 4.0
_BLOCK = "width int, ids binary, codes binary, scalars binary, vectors binary"
_QUERIES = "width int, query_ids binary, query_vectors binary, bounds binary"


def is_searchable(vector: Column) -> Column:
    """Whether a vector has only finite components and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    drawn = np.random.default_rng(width).standard_normal((width, width))
    return np.linalg.qr(drawn)[0].astype(np.float32)


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and per vector its distance from the
    centre and the share of it that the signs explain."""
    with np.errstate(all="ignore"):
        moved = vectors - centre
        length = np.sqrt((moved * moved).sum(axis=1))
        turned = moved.astype(np.float32) @ rotation(vectors.shape[1])
        explained = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / length
    return np.packbits(turned > 0, axis=1), np.stack([length, np.where(length > 0, explained, 1)])


def lowest_squares(queries: np.ndarray, centre: np.ndarray, codes: np.ndarray, scalars: np.ndarray) -> np.ndarray:
    """For every query and code, a bound that the squared distance hardly ever
    falls below; not a number where values are too large to tell."""
    width = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    length, explained = scalars
    with np.errstate(all="ignore"):
        moved = queries - centre
        squares = (moved * moved).sum(axis=1)[:, None]
        product = (moved.astype(np.float32) @ rotation(width)) @ signs.T / np.sqrt(width) / explained
        spread = np.sqrt(np.maximum(0, 1 - explained**2)) / explained / np.sqrt(max(width - 1, 1))
        reach = product + CERTAINTY * np.sqrt(squares) * spread
        return length**2 + squares - 2 * length * reach - 1e-5 * (length**2 + squares)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        apart = vectors.astype(np.float64) - query
        return np.sqrt((apart * apart).sum(axis=1))


class Nearest:
    """The nearest vectors found so far for a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int):
        self.ids, self.queries, self.bounds, self.k = ids, queries, bounds.copy(), k
        self.found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in ids]

    def search(self, ids: np.ndarray, vectors: np.ndarray, lowest: np.ndarray) -> None:
        """Measure the ``vectors`` whose ``lowest`` squared distance leaves them a place."""
        for q, row in enumerate(lowest):
            left = np.flatnonzero(~(row > self.bounds[q] ** 2) & (ids != self.ids[q]))
            if len(left) > 4 * self.k:
                # The most promising ones first: they lower the bound for the rest.
                first = np.argpartition(row[left], self.k)[: self.k + 1]
                self._measure(q, ids[left[first]], vectors[left[first]])
                rest = np.delete(left, first)
                left = rest[~(row[rest] > self.bounds[q] ** 2)]
            if len(left):
                self._measure(q, ids[left], vectors[left])

    def _measure(self, q: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        ids = np.concatenate((self.found[q][0], ids))
        apart = np.concatenate((self.found[q][1], distances(vectors, self.queries[q])))
        best = np.lexsort((ids, apart))[: self.k]
        self.found[q] = ids[best], apart[best]
        if len(best) == self.k:
            self.bounds[q] = min(self.bounds[q], apart[best[-1]])

    def rows(self) -> pa.RecordBatch:
        count = [len(ids) for ids, _ in self.found]
        columns = [np.repeat(self.ids, count), *(np.concatenate([f[i] for f in self.found]) for i in (0, 1))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest rows by Euclidean distance for every query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance
    in double precision; ties go to the smaller id. Rows without an id, and
    vectors that are null, zero or not finite take no part. A query's own id is
    no candidate, a query id that repeats is one query (its smallest vector), and
    vectors are compared with those as long as they are. An empty table gives no
    rows. A vector is missed only if an estimate is off by more than
    ``CERTAINTY`` standard errors.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & is_searchable(F.col("vector")))
    sample: dict[int, list] = {}
    for row in rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect():
        sample.setdefault(len(row.vector), []).append((row.id, row.vector))
    known = {width: (np.array([i for i, _ in found]), np.array([v for _, v in found])) for width, found in sample.items()}

    def centre(width: int) -> np.ndarray:
        return known[width][1].mean(axis=0) if width in known else np.zeros(width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, ids, values in _blocks(batches, BLOCK_ROWS):
            codes, scalars = encode(values, centre(width))
            yield _row([width], [ids, codes, scalars, values], ["width", "ids", "codes", "scalars", "vectors"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, ids, values in _blocks(batches, QUERY_ROWS):
            start = Nearest(ids, values, np.full(len(ids), np.inf), k)
            if width in known:
                start.search(*known[width], np.full((len(ids), len(known[width][0])), -np.inf))
            yield _row([width], [ids, values, start.bounds], ["width", "query_ids", "query_vectors", "bounds"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, nearest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                if asked != row["query_ids"]:
                    if nearest:
                        yield nearest.rows()
                    asked = row["query_ids"]
                    nearest = Nearest(np.frombuffer(asked, np.int64), _matrix(row["query_vectors"], width), np.frombuffer(row["bounds"]), k)
                codes = np.frombuffer(row["codes"], np.uint8).reshape(-1, -(-width // 8))
                lowest = lowest_squares(nearest.queries, centre(width), codes, np.frombuffer(row["scalars"]).reshape(2, -1))
                nearest.search(np.frombuffer(row["ids"], np.int64), _matrix(row["vectors"], width), lowest)
        if nearest:
            yield nearest.rows()

    count = rows.count()
    groups = min(MOST_GROUPS, max(1, -(-count // BLOCK_ROWS)))
    blocks = rows.select("id", "vector").repartition(groups).mapInArrow(pack, _BLOCK)
    asked = rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(ask, _QUERIES)
    every_group = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part")
    pairs = asked.select("*", every_group).join(blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups).cast("long"))), ["width", "part"])
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Width, ids and values of up to ``most`` vectors of equal width."""
    for batch in batches:
        widths = batch["vector"].value_lengths().to_numpy()
        for width in np.unique(widths).tolist():
            same = batch.take(pa.array(np.flatnonzero(widths == width)))
            for start in range(0, same.num_rows, most):
                part = same.slice(start, most)
                yield width, part["id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(-1, width)


def _row(numbers: list[int], arrays: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array([n], pa.int32()) for n in numbers] + [pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data).reshape(-1, width)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
