"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and an even chance for every
word. The weights depend on how often the first word was seen; expectation
maximisation finds them on tuning documents, with counts from which those
documents are deleted.

Texts are packed into blocks of a few megabytes. A block asks for the counts of
its distinct n-grams, by ranges of their hashes, and gets them back in the same
order. So a frequent n-gram is one entry per block, never a row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.blocks import BLOCK, hash_cuts, pack_texts, restore, row_ids, shrink, unpack_texts
from finlake.llm.hashing import mix, word_hashes
from finlake.llm.tables import land
from finlake.sources.tables import read_table

HELD_OUT, TRAINING, TUNING = 0, 1, 2
_START, _END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
# Mixture ratios are gathered to an eighth of a factor of two.
_STEPS = 8
_NEVER = -(1 << 14)


def score_texts(documents: DataFrame, kind: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a bigram model learned from some of them.

    ``kind`` is HELD_OUT (scored only), TRAINING or TUNING (counts for the final
    model, and the weights are fitted on it); null counts as TRAINING. Words are
    separated by blanks, A-Z count as a-z, and each text ends with one end token,
    which is all that a null or blank text has.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``train_types``
    (all and distinct), ``base_score``, the log10 probability under single-word
    counts with 0.1 added to each, and ``score``, that of the model.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(kind, F.lit(TRAINING)).cast("int").alias("kind"), F.col(text).alias("text"))
    blocks = land(rows.mapInArrow(pack_texts, BLOCK), "text-blocks", compression="zstd")
    ranges = 1 << max(4, (blocks.count() // 4).bit_length())
    asked = blocks.mapInArrow(_asker(ranges), "range int, block long, kind int, n int, keys binary, counts binary")
    counts = land(asked.groupBy("range").applyInArrow(_answer, _ANSWER), "ngram-counts", compression="zstd")
    tokens, fit_tokens, types = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "fit_tokens", "types")]).first()

    tuning = blocks.where(F.col("kind") == TUNING).groupBy("block").cogroup(counts.where(F.col("kind") == TUNING).groupBy("block"))
    ratios = tuning.applyInArrow(_tally, "bucket int, pair int, single int, n long").groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n"))
    # Buckets and ratios are logarithms, so this table hardly grows with the data.
    weights = fit_weights(*[c.to_numpy() for c in ratios.toArrow().columns], fit_tokens, types)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score(block, answers, weights, tokens, types)

    return blocks.groupBy("block").cogroup(counts.where("block is not null").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, train_types long, base_score double, score double"
    )


def _tokens(texts: bytes, ends: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block and of each with the one before it, and
    the index of the first token of every text."""
    words, first = word_hashes(unpack_texts(texts, ends))
    first = first + np.arange(len(first))
    token = np.full(first[-1], _END)
    inner = np.ones(len(token), dtype=bool)
    inner[first[1:] - 1] = False
    token[inner] = words
    before = np.concatenate(([_START], token[:-1]))
    before[first[:-1]] = _START
    return token, mix(before * np.uint64(0x9E3779B97F4A7C15) + token), first


def _asker(ranges: int):
    """Turn blocks into questions: their distinct n-grams with their counts,
    one row per range of hashes."""
    cuts = hash_cuts(ranges)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, kind, ends, texts in zip(*[batch[c].to_pylist() for c in ("block", "kind", "ends", "texts")], strict=True):
                out = []
                for n, hashes in enumerate(_tokens(texts, ends)[:2], 1):
                    keys, counts = np.unique(hashes, return_counts=True)
                    at = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
                    for part in range(ranges):
                        a, b = at[part], at[part + 1]
                        if a < b:
                            out.append((part, block, kind, n, shrink(keys[a:b]), counts[a:b].astype(np.uint32).tobytes()))
                columns = list(zip(*out, strict=True))
                types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["range", "block", "kind", "n", "keys", "counts"])

    return ask


# counts: in training and tuning documents; fit_counts: without the tuning ones,
# for tuning blocks. A row without a block sums up the single words of its range.
_ANSWER = "block long, kind int, n int, range int, counts binary, fit_counts binary, tokens long, fit_tokens long, types long"


def _answer(asked: pa.Table) -> pa.Table:
    out = []
    part = asked["range"][0].as_py()
    for n in (1, 2):
        rows = asked.filter(pc.equal(asked["n"], n))
        if not len(rows):
            continue
        keys = [restore(k) for k in rows["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"].to_pylist()])
        kinds = rows["kind"].to_numpy()
        sizes = [len(k) for k in keys]
        kind = np.repeat(kinds, sizes)
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        fit = np.bincount(at, weights=counts * (kind == TRAINING), minlength=len(distinct))
        total = fit + np.bincount(at, weights=counts * (kind == TUNING), minlength=len(distinct))
        if n == 1:
            out.append((None, None, n, part, None, None, int(total.sum()), int(fit.sum()), int((total > 0).sum())))
        ends = np.cumsum(sizes)
        for block, own, a, b in zip(rows["block"].to_pylist(), kinds.tolist(), ends - sizes, ends, strict=True):
            fitted = fit[at[a:b]].astype(np.int64).tobytes() if own == TUNING else None
            out.append((block, own, n, part, total[at[a:b]].astype(np.int64).tobytes(), fitted, None, None, None))
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["block", "kind", "n", "range", "counts", "fit_counts", "tokens", "fit_tokens", "types"]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)


def _looked_up(block: pa.Table, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a block: its count, that of the token before it and
    that of the two together; and where each text starts."""
    token, pair, first = _tokens(block["texts"][0].as_py(), block["ends"][0].as_py())
    answers = answers.sort_by([("n", "ascending"), ("range", "ascending")])
    found = []
    for n, hashes in enumerate((token, pair), 1):
        own = answers.filter(pc.equal(answers["n"], n))[column].to_pylist()
        counts = np.frombuffer(b"".join(own), np.int64)
        found.append(counts[np.unique(hashes, return_inverse=True)[1]])
    single, both = found
    before = np.concatenate((single[-1:], single[:-1]))
    # As many texts start as end, and every block ends with an end token.
    before[first[:-1]] = single[-1]
    return single, before, both, first


def _bucket(count: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else 1 + the floor of the count's log2."""
    return np.frexp(count.astype(np.float64))[1]


def _tally(block: pa.Table, answers: pa.Table) -> pa.Table:
    """How often each ratio of the three estimates occurs, by context bucket.

    ``pair`` and ``single`` are log2 of the two-word and the one-word estimate,
    relative to each other only through a shared scale, in steps.
    """
    single, before, both, _ = _looked_up(block, answers, "fit_counts")
    with np.errstate(divide="ignore", invalid="ignore"):
        pair_log = np.where(both > 0, np.round(_STEPS * np.log2(both / np.maximum(before, 1))), _NEVER)
        single_log = np.where(single > 0, np.round(_STEPS * np.log2(single.astype(np.float64))), _NEVER)
    events, n = np.unique(np.stack([_bucket(before), pair_log, single_log]).astype(np.int32), axis=1, return_counts=True)
    return pa.table([*[pa.array(e) for e in events], pa.array(n.astype(np.int64))], names=["bucket", "pair", "single", "n"])


def fit_weights(bucket: np.ndarray, pair: np.ndarray, single: np.ndarray, n: np.ndarray, tokens: int, types: int, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each of 64 context buckets, by
    expectation maximisation on tallies of tuning documents.

    Ten events with the weights of all buckets together are added to each
    bucket, so rare ones lean on the others and no weight becomes zero, except
    that of the two-word estimate after a context never seen (bucket 0), which
    has no such estimate.
    """
    with np.errstate(over="ignore", under="ignore"):
        estimates = np.stack(
            [
                np.where(pair == _NEVER, 0.0, 2.0 ** (pair / _STEPS)),
                np.where(single == _NEVER, 0.0, 2.0 ** (single / _STEPS) / max(tokens, 1)),
                np.full(len(n), 1 / (types + 1)),
            ]
        )
    overall = np.full(3, 1 / 3)
    weights = np.tile(overall, (65, 1))
    weights[0] = 0, 0.5, 0.5
    for _ in range(rounds):
        parts = weights[bucket].T * estimates
        parts *= n / parts.sum(axis=0)
        overall = (parts.sum(axis=1) + 1) / (n.sum() + 3)
        gathered = np.stack([np.bincount(bucket, weights=p, minlength=65) for p in parts], axis=1) + 10 * overall
        gathered[0, 0] = 0
        weights = gathered / gathered.sum(axis=1, keepdims=True)
    return weights


def _score(block: pa.Table, answers: pa.Table, weights: np.ndarray, tokens: int, types: int) -> pa.Table:
    single, before, both, first = _looked_up(block, answers, "counts")
    mixed = weights[_bucket(before)]
    model = mixed[:, 0] * both / np.maximum(before, 1) + mixed[:, 1] * single / max(tokens, 1) + mixed[:, 2] / (types + 1)
    base = (single + 0.1) / (tokens + 0.1 * (types + 1))
    ids = row_ids(block["ids"][0].as_py(), block["known_ids"][0].as_py())
    size = len(ids)
    return pa.table(
        {
            "doc_id": ids,
            "held_out": np.full(size, block["kind"][0].as_py() == HELD_OUT),
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((single > 0).astype(np.int64), first[:-1]),
            "train_tokens": np.full(size, tokens),
            "train_types": np.full(size, types),
            "base_score": np.add.reduceat(np.log10(base), first[:-1]),
            "score": np.add.reduceat(np.log10(model), first[:-1]),
        }
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; a tenth of
    those tunes it."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    kind = F.when(tenth == 0, HELD_OUT).when(tenth == 1, TUNING).otherwise(TRAINING)
    return score_texts(read_table(spark, tables, "documents"), kind)
