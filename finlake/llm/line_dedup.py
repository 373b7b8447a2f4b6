"""Line deduplication with levelled sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.hashing import span_hashes, text_bytes
from finlake.llm.runs import SortedRuns
from finlake.llm.tables import land, text_row_key, text_slices
from finlake.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
_LINES = "row_id long, row_hash long, line int, key long"


def line_keys(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Hash of every line that is not blank: ``row_id``, ``row_hash``, ``line``
    (its index) and ``key``.

    Lines are equal if they are after stripping blanks at both ends and taking
    A-Z as a-z.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            parts = pc.split_pattern(batch["text"].fill_null(""), "\n")
            keys = pc.ascii_trim(pc.ascii_lower(parts.flatten()), characters=BLANKS)
            data, at = text_bytes(keys)
            first = parts.offsets.to_numpy() - parts.offsets[0].as_py()
            owner = np.repeat(np.arange(len(batch)), np.diff(first))
            full = at[1:] > at[:-1]
            hashes = span_hashes(data, at[:-1], at[1:]).view(np.int64)
            number = (np.arange(len(keys)) - first[owner]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"].take(pa.array(owner[full])), batch["row_hash"].take(pa.array(owner[full])), pa.array(number[full]), pa.array(hashes[full])],
                names=["row_id", "row_hash", "line", "key"],
            )

    return documents.select(*text_row_key(doc_id, text), F.col(text).alias("text")).mapInArrow(lines, _LINES)


class LineIndex:
    """Lines found in at least ``min_documents`` documents, batch after batch.

    Two sets of sorted runs grow with the batches: the lines already known to be
    common, and counts of the others. A new batch is held against the common ones
    first, so a line that many documents share is soon neither counted nor stored
    again.
    """

    def __init__(self, spark: SparkSession, min_documents: int):
        self.min_documents = min_documents
        self.common, self.counts = SortedRuns(spark, "common-lines"), SortedRuns(spark, "line-counts")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of :func:`line_keys`; each document counts once a line."""
        self.counts.add(self.rare(lines).select("row_id", "row_hash", "key").distinct().groupBy("key").agg(F.count("*").alias("n")))
        reached = self.counts.totals().where(F.col("n") >= self.min_documents)
        self.common.add(self.rare(reached))

    def rare(self, lines: DataFrame) -> DataFrame:
        """The rows whose line is not known to be common."""
        return lines.join(self.frequent(), "key", "left_anti")

    def frequent(self) -> DataFrame:
        return self.common.totals().select("key")


def drop_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = 10, batches: int = 4) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all documents.

    The documents enter a :class:`LineIndex` in ``batches`` batches, then every
    line is held against it. Returns the rows of ``documents`` as ``row`` (a
    struct of all their columns), ``kept_text`` with the other lines joined by
    line feeds, ``n_lines`` and ``n_dropped``. A null or empty text is one blank
    line; blank lines always stay.
    """
    lines = land(line_keys(documents, doc_id, text), "lines")
    index = LineIndex(documents.sparkSession, min_documents)
    for batch in range(batches):
        index.add(lines.where(F.pmod("row_hash", F.lit(batches)) == batch))
    dropped = (
        lines.join(index.frequent(), "key", "left_semi")
        .groupBy("row_id", "row_hash")
        .agg(F.array_sort(F.collect_set("line")).alias("dropped"))
    )
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), *text_row_key(doc_id, text))
    found = rows.join(dropped, ["row_id", "row_hash"], "left").select(
        "row", F.split(F.coalesce(F.col(f"row.{text}"), F.lit("")), "\n", -1).alias("parts"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )

    def between(i: Column) -> Column:
        # The lines after the dropped line before place i, up to the one at it.
        start = F.coalesce(F.get("dropped", i - 1), F.lit(-1)) + 1
        return F.slice("parts", start + 1, F.coalesce(F.get("dropped", i), F.size("parts")) - start)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), between))
    return found.select(
        "row",
        F.when(F.size("dropped") == 0, F.coalesce(F.col(f"row.{text}"), F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.size("parts").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that every document keeps once those in 10 or more documents go."""
    kept = drop_repeated_lines(read_table(spark, tables, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
