"""Removing passages that occur twice, with a logarithmic family of sparse suffix arrays.

Every string of ``length`` bytes has an anchor: the place in it where the hash
of the next ``CORE`` bytes is smallest. Copies have the same anchor, so it is
enough to index the suffixes that start at anchors. An entry stands for a
stretch of strings with one anchor and holds two hashes: of the bytes at the
anchor, by which suffixes are sorted and compared first, and of the whole
stretch. Entries of a batch form a sorted array, which is scanned against the
earlier ones; arrays of equal size merge.

Stretches found twice as a whole are repeated. Where only the anchor recurs,
copies end or differ nearby; there, and only there, every single string is
looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.blocks import BLOCK, compress, decompress, hash_cuts, pack_texts, restore, row_ids, shrink, unpack_texts
from finlake.llm.hashing import mix, prefix_hashes, substring_hashes, text_bytes
from finlake.llm.tables import land, remove_landed
from finlake.session import run_folder
from finlake.sources.tables import read_table

LENGTH = 400
CORE = 128
_STEP_BYTES = 1 << 20
_ENTRY = "core long, stretch long, n int, block long"


class SuffixIndex:
    """Sorted arrays of suffix entries, batch after batch.

    A new batch becomes an array and is scanned against all others, core by core,
    for entries that recur. Matches are kept for both sides, so an old block learns
    of later copies. Two arrays on one level merge into one on the next before more
    are added, so n batches leave at most two arrays on each of log2(n) + 1 levels.
    An entry holds ``core``, ``stretch``, ``n`` (how often it occurs in its block)
    and ``block``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: dict[int, list[str]] = {}
        self.found: list[str] = []

    def add(self, entries: DataFrame) -> None:
        # From the top, so that each level has room for what comes from below.
        for level in sorted(self.levels, reverse=True):
            if len(self.levels[level]) == 2:
                merged = self.levels.pop(level)
                self.levels.setdefault(level + 1, []).append(self._write(self._read(*merged).repartition("core")))
                for path in merged:
                    remove_landed(self.spark, path)
        array = self._write(entries)
        self._scan(array)
        self.levels.setdefault(0, []).append(array)

    def _scan(self, array: str) -> None:
        """Keep what recurs among the cores of a new array, in it or elsewhere."""
        entries = self._read(array).withColumn("new", F.lit(True))
        if older := [path for paths in self.levels.values() for path in paths]:
            entries = entries.unionByName(self._read(*older).withColumn("new", F.lit(False)))
        core, stretch = Window.partitionBy("core"), Window.partitionBy("core", "stretch")
        entries = entries.repartition("core").withColumn("copies", F.sum("n").over(stretch)).withColumn("lowest", F.min("block").over(stretch))
        entries = entries.withColumn("all", F.sum("n").over(core)).withColumn("touched", F.max("new").over(core)).where("touched and all > 1")
        path = run_folder(self.spark, "suffix-matches")
        flags = [(F.col("copies") > 1).alias("whole"), (F.col("copies") < F.col("all")).alias("varied"), (F.col("block") > F.col("lowest")).alias("later")]
        entries.select("block", "stretch", *flags).write.parquet(path)
        self.found.append(path)

    def matches(self) -> DataFrame:
        """All entries that recur, as the scans of all batches found them.

        ``block``, ``stretch``, ``whole`` (it occurs twice as it is) and
        ``listed``: its strings are to be looked up one by one, since its core
        recurs in other stretches too. Of the copies of a stretch, only the one
        in the lowest block is listed, for others to find.
        """
        found = self.spark.read.schema("block long, stretch long, whole boolean, varied boolean, later boolean").parquet(*self.found)
        flags = found.groupBy("block", "stretch").agg(*[F.max(c).alias(c) for c in ("whole", "varied", "later")])
        return flags.select("block", "stretch", "whole", F.expr("varied and not later").alias("listed"))

    def remove(self) -> None:
        """Delete all arrays and matches."""
        for path in [*self.found, *[path for paths in self.levels.values() for path in paths]]:
            remove_landed(self.spark, path)
        self.levels.clear()
        self.found.clear()

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(_ENTRY).parquet(*paths)

    def _write(self, entries: DataFrame) -> str:
        path = run_folder(self.spark, "suffix-array")
        entries.sortWithinPartitions("core", "stretch").write.parquet(path)
        return path


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Stretches of consecutive strings with one anchor, over texts in a row:
    first and last start, hash of the core and hash of the stretch."""
    width = length - core + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_hashes(data)
    places = np.arange(len(data) - core + 1)
    hashes = substring_hashes(sums, places, places + core)
    # Hash and place in one number: the minimum names its place, ties go left.
    bits = np.uint64(len(data).bit_length())
    low = ((hashes >> bits) << bits) | places.astype(np.uint64)
    size = 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[: size - width], low[width - size :])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    same = owner[: len(anchor)] == owner[length - 1 :]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (same[1:] != same[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[same[first]], last[same[first]]
    at = anchor[first]
    whole = mix(substring_hashes(sums, first, last + length) + (at - first).astype(np.uint64))
    return first, last, hashes[at], whole


def _steps(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about a megabyte: their range, bytes and offsets."""
    data, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _STEP_BYTES, side="right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def drop_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, core: int = CORE, batches: int = 4) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same or another text.

    Texts are taken as UTF-8 and strings never cross from one text to the next;
    overlapping ones count, and all are judged on the input. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining bytes. A null text is empty. Repeated rows are
    copies of each other.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.lit(0).alias("kind"), F.col(text).alias("text"))
    blocks_at = run_folder(spark, "text-blocks")
    blocks = land(rows.mapInArrow(pack_texts, BLOCK), "text-blocks", "zstd", blocks_at)
    ranges = 1 << max(4, (blocks.count() // 4).bit_length())

    def entries(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for block, ends, texts in zip(*[batch[c].to_pylist() for c in ("block", "ends", "texts")], strict=True):
                parts = [stretches(data, offsets, length, core)[2:] for _, _, data, offsets in _steps(unpack_texts(texts, ends))]
                cores, whole = (np.concatenate(x) for x in zip(*parts, strict=True))
                _, first, n = np.unique(whole, return_index=True, return_counts=True)
                columns = [cores[first].view(np.int64), whole[first].view(np.int64), n.astype(np.int32), np.full(len(n), block)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["core", "stretch", "n", "block"])

    index = SuffixIndex(spark)
    for batch in range(batches):
        index.add(blocks.where(F.pmod("block", F.lit(batches)) == batch).select("block", "ends", "texts").mapInArrow(entries, _ENTRY))
    flags = index.matches()

    def settle(block: pa.Table, flags: pa.Table) -> pa.Table:
        return _settle(block, flags, length, core, ranges)

    settled = land(blocks.groupBy("block").cogroup(flags.groupBy("block")).applyInArrow(settle, _SETTLED), "passages", compression="zstd")
    index.remove()
    remove_landed(spark, blocks_at)
    asked = settled.where("keys is not null").select("range", "block", "keys", "counts")
    answers = asked.groupBy("range").applyInArrow(_repeated, "block long, keys binary")
    open_ = settled.where("open is not null").select("block", "doc_id", "open", "covered", "starts")

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return _finish(texts, answers, length)

    rest = open_.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, _KEPT)
    return settled.where("n_bytes is not null").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").unionByName(rest)


_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
# Three kinds of rows: finished texts; texts still open, with the bytes covered
# so far and the strings to look up; and the hashes of strings, by range.
_SETTLED = f"{_KEPT}, block long, open binary, covered binary, starts binary, range int, keys binary, counts binary"


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
    """Size, removed bytes and runs, and the rest, once all bytes from each
    start to its end are gone."""
    change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), spans, data[~gone].tobytes()


def _settle(block: pa.Table, flags: pa.Table, length: int, core: int, ranges: int) -> pa.Table:
    if not len(block):
        return _table(_SETTLED, [])
    flags = flags.sort_by("stretch")
    known = flags["stretch"].to_numpy()
    whole, listed = (flags[c].to_numpy(zero_copy_only=False) for c in ("whole", "listed"))
    number, ids = block["block"][0].as_py(), row_ids(block["ids"][0].as_py(), block["known_ids"][0].as_py()).to_pylist()
    out, asked = [], []
    for start, _, data, offsets in _steps(unpack_texts(block["texts"][0].as_py(), block["ends"][0].as_py())):
        first, last, _, stretch = stretches(data, offsets, length, core)
        stretch = stretch.view(np.int64)
        at = np.minimum(np.searchsorted(known, stretch), max(len(known) - 1, 0))
        hit = known[at] == stretch if len(known) else np.zeros(len(stretch), dtype=bool)
        first, last, at = first[hit], last[hit], at[hit]
        gone, look = whole[at], listed[at]
        # Copies of one stretch within the block are listed once.
        once = np.zeros(len(at), dtype=bool)
        once[np.unique(at, return_index=True)[1]] = True
        width = last - first + 1
        if (send := look & (~gone | once)).any():
            places = np.repeat(first[send] - np.cumsum(width[send]) + width[send], width[send]) + np.arange(width[send].sum())
            witness = np.repeat(at[send] * 2 + gone[send], width[send])
            hashes = substring_hashes(prefix_hashes(data), places, places + length)
            asked.append((hashes, witness))
        owner = np.searchsorted(offsets, first, side="right") - 1
        begin = np.searchsorted(owner, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            own, part = slice(begin[i], begin[i + 1]), data[offsets[i] : offsets[i + 1]]
            a, b, sure = first[own] - offsets[i], last[own] - offsets[i], gone[own]
            if (~sure).any():
                values = [compress(part.tobytes()), np.stack([a[sure], b[sure] + length]).tobytes(), np.stack([a[~sure], b[~sure]]).tobytes()]
                out.append({"doc_id": ids[start + i], "block": number} | dict(zip(("open", "covered", "starts"), values, strict=True)))
            else:
                out.append({"doc_id": ids[start + i]} | dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), _cut(part, a, b + length), strict=True)))
    if asked:
        hashes, witness = (np.concatenate(x) for x in zip(*asked, strict=True))
        # A stretch that occurs in several steps of the block is listed in each;
        # its strings still count once.
        copies = witness & 1 == 1
        seen = np.unique(hashes[copies])
        keys, counts = np.unique(np.concatenate([hashes[~copies], seen]), return_counts=True)
        cuts = [0, *np.searchsorted(keys, hash_cuts(ranges)).tolist(), len(keys)]
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                out.append({"range": part, "block": number, "keys": shrink(keys[a:b]), "counts": counts[a:b].astype(np.uint32).tobytes()})
    return _table(_SETTLED, out)


def _repeated(asked: pa.Table) -> pa.Table:
    """For each block the strings of one range of hashes that occur twice."""
    keys = [restore(k) for k in asked["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in asked["counts"].to_pylist()])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    twice = np.bincount(at, weights=counts)[at] > 1
    ends = np.cumsum([len(k) for k in keys])
    found = [shrink(k[twice[e - len(k) : e]]) for k, e in zip(keys, ends, strict=True)]
    return pa.table([asked["block"], pa.array(found, pa.binary())], names=["block", "keys"])


def _finish(texts: pa.Table, answers: pa.Table, length: int) -> pa.Table:
    twice = np.unique(np.concatenate([np.zeros(0, np.uint64), *[restore(k) for k in answers["keys"].to_pylist()]]))
    out = []
    for doc_id, text, covered, starts in zip(*[texts[c].to_pylist() for c in ("doc_id", "open", "covered", "starts")], strict=True):
        data = np.frombuffer(decompress(text), np.uint8)
        (a, b), (low, high) = (np.frombuffer(x, np.int64).reshape(2, -1) for x in (covered, starts))
        width = high - low + 1
        places = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
        hashes = substring_hashes(prefix_hashes(data), places, places + length)
        at = np.minimum(np.searchsorted(twice, hashes), max(len(twice) - 1, 0))
        places = places[twice[at] == hashes] if len(twice) else places[:0]
        values = _cut(data, np.append(a, places), np.append(b, places + length))
        out.append({"doc_id": doc_id} | dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), values, strict=True)))
    return _table(_KEPT, out)


def _table(schema: str, rows: list[dict]) -> pa.Table:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in fields]))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document keeps once passages of 400 bytes that recur are gone."""
    kept = drop_repeated_passages(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
