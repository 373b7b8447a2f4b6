"""Texts packed into compressed blocks of a few megabytes.

Operators that must look up something for every place of every text work block
by block: a block asks for its distinct hashes once, by ranges of hashes, so
what many texts share costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finlake.llm.tables import text_slices

BLOCK = "block long, kind int, ids binary, known_ids binary, ends binary, texts binary"
BLOCK_BYTES = 4 << 20


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts of one ``kind``, from rows of ``id``, ``kind`` and
    ``text``. Land them before use: their numbers depend on the partitions."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    held: dict[int, list[pa.RecordBatch]] = {}

    def block(kind: int) -> pa.RecordBatch:
        nonlocal number
        number += 1
        rows = pa.Table.from_batches(held.pop(kind)).combine_chunks()
        texts = pc.cast(rows["text"].fill_null("").combine_chunks(), pa.large_binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        known = rows["id"].is_valid().to_numpy()
        values = [rows["id"].fill_null(0).to_numpy().tobytes(), known.tobytes(), ends.astype(np.int64).tobytes(), compress(b"".join(texts.to_pylist()))]
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([kind], pa.int32()), *[pa.array([v], pa.binary()) for v in values]], names=["block", "kind", "ids", "known_ids", "ends", "texts"])

    for batch in text_slices(batches, most_bytes=BLOCK_BYTES // 4):
        kinds = batch["kind"].to_numpy()
        for kind in np.unique(kinds).tolist():
            held.setdefault(kind, []).append(batch.filter(pa.array(kinds == kind)))
            if sum(b["text"].nbytes for b in held[kind]) >= BLOCK_BYTES:
                yield block(kind)
    for kind in sorted(held):
        yield block(kind)


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def decompress(data: bytes) -> pa.Buffer:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, "zstd") if size else pa.py_buffer(b"")


def unpack_texts(texts: bytes, ends: bytes) -> pa.LargeStringArray:
    """The texts of a block."""
    offsets = np.concatenate(([0], np.frombuffer(ends, np.int64)))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), decompress(texts))


def row_ids(ids: bytes, known: bytes) -> pa.Array:
    """The ids of a block's rows, null where the row had none."""
    return pa.array(np.frombuffer(ids, np.int64), mask=~np.frombuffer(known, bool))


def hash_cuts(ranges: int) -> np.ndarray:
    """Where the hashes from 0 to 2**64 are cut into ``ranges`` (a power of two)."""
    return np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - ranges.bit_length() + 1)


def shrink(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, which compresses well."""
    return np.ascontiguousarray(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def restore(data: bytes) -> np.ndarray:
    """The keys that :func:`shrink` was given."""
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)
