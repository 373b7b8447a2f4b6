"""Sampled SentencePiece segmentations that decode without loss.

A text can be cut into pieces of the vocabulary in many ways. Forward filtering
sums the probabilities of all ways to reach each character; backward sampling
then walks from the end to the start and draws each piece by its share. Random
numbers come from the row's key and the place in the text, so a row is always
cut the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.hashing import mix, powers
from finlake.llm.tables import text_slices
from finlake.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_SLICE_BYTES = 1 << 20


@dataclass
class Lattice:
    """Nodes and, for each, the pieces that can end there.

    ``last`` is the node at the end of each unit; nodes below ``units`` are
    starts. Node i has the edges from ``edge_at[i]`` on; ``piece`` and ``before``
    name an edge's piece and the node that it starts from, ``share`` sums the
    edges' probabilities.
    """

    units: int
    last: np.ndarray
    edge_at: np.ndarray
    before: np.ndarray
    piece: np.ndarray
    share: np.ndarray

    def draw(self, node: np.ndarray, random: np.ndarray) -> np.ndarray:
        """An edge into each node, picked by a number from 0 to 1."""
        first, after = self.edge_at[node], self.edge_at[node + 1]
        low = self.share[first]
        mark = low + random * (self.share[after] - low)
        edge, open_ = first.copy(), np.flatnonzero(after - first > 1)
        while len(open_):
            # Few edges lead into a node: step along those not yet passed.
            at = edge[open_]
            open_ = open_[(self.share[at + 1] <= mark[open_]) & (at + 1 < after[open_])]
            edge[open_] += 1
        return edge


@dataclass
class Pieces:
    """A vocabulary whose pieces never run from one word into the next.

    ``hashes`` (sorted), ``ids`` and ``log_weight`` describe the ordinary
    pieces, ``byte_ids`` the pieces for single bytes, which spell characters
    that have no piece. The white-space mark is a plain space here, so a mark
    that a text itself contains is spelled in bytes and comes back as it was.
    """

    hashes: np.ndarray
    ids: np.ndarray
    log_weight: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    spelled: list[bytes]
    joined: np.ndarray
    filter: np.ndarray

    @classmethod
    def load(cls, model_file: str, evenness: float = 1.0) -> Pieces:
        """Read the pieces of a SentencePiece model. Piece number r in order of
        score weighs (r + 1) ** -evenness, as word frequencies fall with rank."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        byte_ids, spelled, words = np.zeros(256, np.int32), [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                spelled.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                words.append((piece.replace("▁", " "), i, model.get_score(i)))
                spelled.append(words[-1][0].encode())
        if any(" " in w.lstrip(" ") for w, _, _ in words):
            raise ValueError("the model has pieces that span words")
        words.sort(key=lambda w: (-w[2], w[1]))
        hashes = np.concatenate([_spans(_prefix(_points(w)), np.array([0]), np.array([len(w)])) for w, _, _ in words])
        order = np.argsort(hashes)
        lengths = np.unique([len(w) for w, _, _ in words])
        # Characters that occur within longer pieces; text is cut at all others.
        joined = np.unique(_points("".join(w for w, _, _ in words if len(w) > 1)))
        table = np.zeros(1 << 20, dtype=bool)
        table[_slot(hashes)] = True
        weight = -evenness * np.log1p(np.arange(len(words)))
        return cls(hashes[order], np.array([i for _, i, _ in words], np.int32)[order], weight[order], lengths, byte_ids, spelled, joined, table)

    def encode(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's start."""
        # A space goes before each text that is not empty, as the model expects.
        points = _points("".join(" " + t if t else "" for t in texts))
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        text_at = np.concatenate(([0], np.cumsum(sizes)))
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        # Units: pieces can't cross from one to the next.
        space = points == 32
        alone = ~self._in(self.joined, points)
        begins = np.zeros(len(points), dtype=bool)
        begins[text_at[:-1][sizes > 0]] = True
        begins[1:] |= (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(points))
        _, first, unit = np.unique(_spans(_prefix(points), starts, ends), return_index=True, return_inverse=True)

        lattice = self._lattice(points, starts[first], (ends - starts)[first])

        # Walk all occurrences back from their ends at once.
        owner = np.searchsorted(text_at, starts, side="right") - 1
        place = mix((ends - text_at[owner]).astype(np.uint64)) ^ seeds[owner]
        live, node = np.arange(len(starts)), lattice.last[unit]
        taken, at_step = [], []
        while len(live):
            place = mix(place + _BASE)
            edge = lattice.draw(node, (place >> np.uint64(11)).astype(np.float64) / (1 << 53))
            taken.append(lattice.piece[edge])
            at_step.append(live)
            node = lattice.before[edge]
            on = node >= lattice.units
            live, node, place = live[on], node[on], place[on]
        return self._spell(taken, at_step, len(starts), np.searchsorted(starts, text_at))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row's pieces."""
        return b"".join([self.spelled[i] for i in ids.tolist()])[1:].decode()

    def _in(self, known: np.ndarray, points: np.ndarray) -> np.ndarray:
        table = np.zeros(0x110000, dtype=bool)
        table[known] = True
        return table[points]

    def _lattice(self, points: np.ndarray, starts: np.ndarray, size: np.ndarray) -> Lattice:
        """All ways to cut the given units, with the share of each last piece.

        Nodes are the boundaries between characters, numbered by their distance
        from the start of the unit, then by unit, longest first; so all nodes at
        one distance lie together and are filtered at once.
        """
        by_size = np.argsort(-size, kind="stable")
        reach = np.searchsorted(-size[by_size], -np.arange(size.max() + 1), side="right")
        level = np.concatenate(([0], np.cumsum(reach)))
        distance = np.repeat(np.arange(len(reach)), reach)
        rank = np.arange(level[-1]) - level[distance]
        bound = starts[by_size][rank] + distance

        sums, inverse = _prefix(points)[bound], powers(_INVERSE, len(points) + 1)[bound]
        found = []
        for length in self.lengths[self.lengths < len(reach)].tolist():
            start = level[distance[level[length] :] - length] + rank[level[length] :]
            hashes = (sums[level[length] :] - sums[start]) * inverse[start]
            node = np.flatnonzero(self.filter[_slot(hashes)])
            hashes = hashes[node]
            known = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[known] == hashes
            node, known = node[same], known[same]
            found.append((node + level[length], start[node], self.ids[known], self.log_weight[known]))
            if length == 1:
                # No piece: spelled in bytes, marked by the negative character.
                spelled = np.ones(len(start), dtype=bool)
                spelled[node] = False
                node = np.flatnonzero(spelled)
                marks = -points[bound[start[node]]].astype(np.int32) - 1
                found.append((node + level[1], start[node], marks, np.full(len(node), 2 * self.log_weight.min())))

        ways = np.zeros(level[-1], np.int64)
        for node, *_ in found:
            ways[node] += 1
        edge_at = np.concatenate(([0], np.cumsum(ways)))
        free = edge_at[:-1].copy()
        before, piece, share = np.zeros(edge_at[-1], np.int64), np.zeros(edge_at[-1], np.int32), np.zeros(edge_at[-1])
        for node, *values in found:
            edge = free[node]
            free[node] += 1
            before[edge], piece[edge], share[edge] = values
        total = np.zeros(level[-1])
        for step in range(1, len(reach)):
            nodes = slice(level[step], level[step + 1])
            edges = slice(edge_at[nodes.start], edge_at[nodes.stop])
            first = edge_at[nodes] - edges.start
            sums = share[edges] + total[before[edges]]
            top = np.maximum.reduceat(sums, first)
            sums = np.exp(sums - np.repeat(top, ways[nodes]))
            whole = np.add.reduceat(sums, first)
            total[nodes] = top + np.log(whole)
            share[edges] = sums / np.repeat(whole, ways[nodes])
        last = np.zeros(len(size), np.int64)
        last[by_size] = level[size[by_size]] + np.arange(len(size))
        return Lattice(len(size), last, edge_at, before, piece, np.concatenate(([0.0], np.cumsum(share))))

    def _spell(self, taken: list[np.ndarray], at_step: list[np.ndarray], units: int, unit_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the pieces, drawn back to front, in order; spell bytes out."""
        picked, unit = np.concatenate(taken), np.concatenate(at_step)
        point = -(picked + 1)
        width = np.where(picked >= 0, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))
        length = np.bincount(unit, weights=width, minlength=units).astype(np.int64)
        end = np.cumsum(length)
        out = np.zeros(end[-1], np.int32)
        free = end.copy()
        offset = 0
        for ids, live in zip(taken, at_step, strict=True):
            wide = width[offset : offset + len(ids)]
            offset += len(ids)
            free[live] -= wide
            plain = ids >= 0
            out[free[live[plain]]] = ids[plain]
            for at, p in zip(free[live[~plain]].tolist(), (-(ids[~plain] + 1)).tolist(), strict=True):
                spelled = self.byte_ids[list(chr(p).encode())]
                out[at : at + len(spelled)] = spelled
        return out, np.concatenate(([0], end))[unit_at]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _prefix(points: np.ndarray) -> np.ndarray:
    out = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(points)), out=out[1:])
    return out


def _spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]


def sample_pieces(documents: DataFrame, key: Column, model_file: str, text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """Cut every text into pieces, drawn by ``key``, and decode them again.

    Returns ``row`` (a struct of ``keep``, by default all columns), ``pieces``
    (ids), and ``lossless``: whether decoding gives the text back. Null and
    empty texts have no pieces. Rows with equal keys and texts are cut alike.
    The model is read on the driver; its path need not exist elsewhere.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in text_slices(batches, most_bytes=_SLICE_BYTES):
            texts = batch["text"].fill_null("").to_pylist()
            ids, at = pieces.encode(texts, batch["key"].to_numpy().view(np.uint64))
            same = [pieces.decode(ids[a:b]) == t for a, b, t in zip(at[:-1], at[1:], texts, strict=True)]
            listed = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch["row"], listed, pa.array(same, pa.bool_())], names=["row", "pieces", "lossless"])

    row = F.struct(*(keep or [F.col(f"`{c}`") for c in documents.columns])).alias("row")
    rows = documents.select(row, F.xxhash64(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, pieces array<int>, lossless boolean")


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def sampled_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """One sampled segmentation of every document."""
    documents = read_table(spark, tables, "documents")
    pieces = sample_pieces(documents, F.col("doc_id"), default_model(), keep=[F.col("doc_id")])
    return pieces.select("row.doc_id", F.size("pieces").cast("long").alias("n_pieces"), "lossless", "pieces")
