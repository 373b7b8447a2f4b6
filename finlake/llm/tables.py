"""Landing intermediate tables in the shared folder, and keys of rows."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.session import run_folder

# Characters that separate words, as a regular expression of a word.
WORD = r"[^\x20\x09-\x0D]+"
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def land(df: DataFrame, name: str, compression: str = "snappy", path: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so later steps
    neither repeat its work nor depend on the executors that did it. ``path``
    names a new folder for it that the caller will remove."""
    path = path or run_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_landed(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def word_count(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two columns that tell documents apart and are never null. Rows equal in
    both hold the same id and text, so whatever is found for one holds for the
    other."""
    return [F.coalesce(F.col(doc_id), F.lit(-1)).cast("long").alias("row_id"), F.xxhash64(doc_id, text).alias("row_hash")]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 20, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut record batches into consecutive pieces of a few megabytes of text,
    which bounds the memory of array operations; a longer text stands alone."""
    for batch in batches:
        sizes = batch.column(column).fill_null("").cast(pa.large_string())
        at = memoryview(sizes.buffers()[1]).cast("q")[sizes.offset : sizes.offset + len(sizes) + 1] if len(sizes) else [0]
        start = 0
        for i in range(1, batch.num_rows + 1):
            if i == batch.num_rows or at[i + 1] - at[start] > most_bytes or i - start >= most_rows:
                yield batch.slice(start, i - start)
                start = i


def word_pieces(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists of about ``size`` bytes, so that the words of
    a very long text are never all in memory."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            blank = _BLANK.search(text, end)
            end = blank.start() if blank else len(text)
        yield text[start:end].split()
        start = end
