"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors. All terms count; those
that tell toxic examples from others count once more, in a part of their own, so
one insult in a long text still decides. The examples lie in an inverted index
whose postings are cut into blocks with the largest weight of each, so a search
only opens blocks that can still hold one of the nearest examples, and stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.hashing import text_bytes
from finlake.llm.tables import text_slices
from finlake.sources.tables import read_table

# Labelled rows to learn from, at most: the index has a fixed size.
MAX_EXAMPLES = 4000
NEIGHBOURS = 31
BLOCK = 128
# Share of the telling terms in a cosine, if a text has any.
TELLING = 0.9
_TOGETHER = 256
REJECT_FROM = 0.7

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Beginnings of all runs of letters, as numbers, and where each text's start.

    Every run gives its first five bytes and its first seven (0 if it is
    shorter), so inflected forms of a word fall together.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    letter = np.zeros(len(data) + 2, dtype=bool)
    letter[1:-1] = _LETTER[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | cut))
    size = np.flatnonzero(letter[:-1] & (~letter[1:] | cut)) - starts
    padded = np.append(data, np.zeros(8, np.uint8))
    first = np.zeros(len(starts), np.int64)
    for i in range(5):
        first |= np.where(i < size, padded[starts + i], 0).astype(np.int64) << (8 * i)
    more = first | padded[starts + 5].astype(np.int64) << 40 | padded[starts + 6].astype(np.int64) << 48
    out = np.stack([first, np.where(size >= 7, more, 0)], axis=1).ravel()
    return out, 2 * np.searchsorted(starts, offsets)


def repeated_terms(found: np.ndarray) -> np.ndarray:
    """The terms of a text: its stems, and again those found at least two, four
    and eight times in every 500 words, since a common stem may tell much when
    it piles up."""
    words, count = np.unique(found[found != 0], return_counts=True)
    dense = count / max(1.0, len(found) / 1000)
    return np.concatenate([words, *[words[dense >= 1 << level] | level << 56 for level in (1, 2, 3)]])


@dataclass
class Terms:
    """Known terms with their weights; ``telling`` holds the places of some."""

    known: np.ndarray
    idf: np.ndarray
    telling: np.ndarray
    new_idf: float

    @classmethod
    def fit(cls, toxic: np.ndarray, texts: list[np.ndarray]) -> Terms:
        """``texts``: the terms of every example, from :func:`repeated_terms`.

        A term is telling if its share among toxic examples is eight times that
        among the others, and too high for chance: even with as many terms tried
        as there are, one that means nothing gets in once in twenty fits.
        """
        n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
        known, at = np.unique(np.concatenate([np.zeros(0, np.int64), *texts]), return_inverse=True)
        owner_toxic = np.repeat(toxic, [len(t) for t in texts])
        df = np.bincount(at, minlength=len(known))
        hits = np.bincount(at, weights=owner_toxic, minlength=len(known))
        clean = df - hits
        usual = n_toxic * (clean + 1) / (n_clean + 1)
        # Chernoff's bound for a Poisson count this far above its mean.
        with np.errstate(divide="ignore", invalid="ignore"):
            rare = np.where(hits > 0, hits * np.log(hits / usual), 0) - hits + usual >= np.log(20 * max(int((hits > 0).sum()), 1))
        telling = (hits > usual) & rare & (hits / max(n_toxic, 1) >= 8 * (clean + 0.5) / (n_clean + 1))
        return cls(known, np.log((len(texts) + 1) / (df + 1)) + 1, np.flatnonzero(telling), float(np.log(len(texts) + 1) + 1))

    def weigh(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A text as a unit vector: places and TF-IDF weights of its known terms.

        New terms only add to its length. Telling terms have a second place,
        after all known ones; how often a stem occurs shows in its repeated terms.
        """
        if not len(self.known) or not len(found):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        at = np.sort(at[self.known[at] == found])
        weight = self.idf[at] / np.sqrt((self.idf[at] ** 2).sum() + (len(found) - len(at)) * self.new_idf**2)
        second = np.flatnonzero(np.isin(self.telling, at, assume_unique=True))
        if not len(second):
            return at, weight
        extra = self.idf[self.telling[second]]
        extra *= np.sqrt(TELLING / (extra**2).sum())
        return np.append(at, second + len(self.known)), np.append(weight * np.sqrt(1 - TELLING), extra)


@dataclass
class ExampleIndex:
    """Labelled examples in an inverted index over all their terms.

    The postings of one term lie together, by row; ``cuts`` says where each block
    of rows starts among them, and ``block_max`` holds its largest weight. Terms
    found in every sixteenth example are ``frequent``: their lists have a weight
    for every row and are read without blocks.
    """

    terms: Terms
    toxic: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray
    block_max: np.ndarray
    frequent: np.ndarray
    open_place: np.ndarray
    open_lists: np.ndarray
    base_rate: float
    none_rate: float

    @classmethod
    def fit(cls, ids: np.ndarray, toxic: np.ndarray, texts: list[np.ndarray]) -> ExampleIndex:
        terms = Terms.fit(toxic, texts)
        vectors = [terms.weigh(t) for t in texts]
        # Examples that share their heaviest terms become neighbours, so that
        # few blocks have a large weight for a term.
        order = np.array(sorted(range(len(ids)), key=lambda i: (vectors[i][0][np.argsort(-vectors[i][1], kind="stable")[:8]].tolist(), ids[i])), dtype=np.int64)
        places = len(terms.known) + len(terms.telling)
        row = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        at, weight = (np.concatenate([np.zeros(0, t), *[vectors[i][part] for i in order]]) for part, t in enumerate((np.int64, np.float64)))
        by_term = np.argsort(at, kind="stable")
        row, at, weight = row[by_term], at[by_term], weight[by_term]
        blocks = -(-len(order) // BLOCK)
        slot = at * blocks + row // BLOCK
        cuts = np.zeros(places * blocks + 1, np.int32)
        np.cumsum(np.bincount(slot, minlength=places * blocks), out=cuts[1:])
        block_max = np.zeros(places * blocks, np.float32)
        np.maximum.at(block_max, slot, weight.astype(np.float32))

        frequent = np.flatnonzero(np.bincount(at, minlength=places) > len(order) / 16)
        open_place = np.full(places, -1, np.int32)
        open_place[frequent] = np.arange(len(frequent))
        often = open_place[at] >= 0
        open_lists = np.zeros((len(frequent), len(order)))
        open_lists[open_place[at[often]], row[often]] = weight[often]

        base = (toxic.sum() + 1) / (len(toxic) + 2)
        without = np.array([not len(a) or a[-1] < len(terms.known) for a, _ in vectors], dtype=bool)
        none = ((toxic & without).sum() + base) / (without.sum() + 1)
        return cls(terms, toxic[order], ids[order], row.astype(np.int32), weight, cuts, block_max.reshape(places, blocks), frequent, open_place, open_lists, float(base), float(none))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, rows and cosines of the ``k`` nearest examples; ties go
        to smaller ids."""
        for start in range(0, len(vectors), _TOGETHER):
            part = vectors[start : start + _TOGETHER]
            # What frequent terms add is found for many texts in one product.
            dense, rest = np.zeros((len(part), len(self.frequent))), []
            for row, (at, weight) in zip(dense, part, strict=True):
                place = self.open_place[at]
                row[place[place >= 0]] = weight[place >= 0]
                rest.append((at[place < 0], weight[place < 0]))
            for (at, weight), sums in zip(rest, dense @ self.open_lists, strict=True):
                yield self._search(at, weight, sums, k)

    def _search(self, at: np.ndarray, weight: np.ndarray, sums: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(sums):
            return np.zeros(0, np.int64), np.zeros(0)
        # Bounds are held in single precision, so they get some room.
        bound = np.maximum.reduceat(sums, np.arange(0, len(sums), BLOCK)) + weight.astype(np.float32) @ self.block_max[at] * 1.00001 + 1e-6
        order = np.argsort(-bound, kind="stable")
        opened = order[:2]
        while True:
            cosines = np.round(self._cosines(at, weight, sums, np.sort(opened)), 12)
            least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
            rows = np.flatnonzero((cosines >= least) & (cosines > 0))
            rows = rows[np.lexsort((self.ids[rows], -cosines[rows]))[:k]]
            wanted = int((bound >= least).sum())
            if wanted <= len(opened):
                return rows, cosines[rows]
            opened = order[:wanted]

    def _cosines(self, at: np.ndarray, weight: np.ndarray, sums: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines with the examples of some blocks; 0 for all others."""
        slot = at[:, None] * self.block_max.shape[1] + blocks
        first, last = self.cuts[slot], self.cuts[slot + 1]
        full = last > first
        size = (last - first)[full]
        posting = np.repeat(first[full] - np.cumsum(size) + size, size) + np.arange(size.sum())
        values = np.repeat(np.broadcast_to(weight[:, None], slot.shape)[full], size) * self.weights[posting]
        inside = np.zeros(self.block_max.shape[1], dtype=bool)
        inside[blocks] = True
        return np.where(np.repeat(inside, BLOCK)[: len(sums)], sums + np.bincount(self.rows[posting], values, len(sums)), 0)

    def score(self, texts: list[np.ndarray]) -> Iterator[tuple[float, list[int]]]:
        """For the terms of each text the share of toxic votes, which weigh more
        the nearer an example is, drawn towards the usual rate by one vote's
        worth; and the ids of the voters."""
        vectors = [self.terms.weigh(t) for t in texts]
        for (at, _), (rows, cosines) in zip(vectors, self.nearest(vectors), strict=True):
            usual = self.base_rate if len(at) and at[-1] >= len(self.terms.known) else self.none_rate
            votes = cosines**2 / (1.02 - np.minimum(cosines, 1))
            yield float((votes @ self.toxic[rows] + usual) / (votes.sum() + 1)), self.ids[rows].tolist()


def fit_examples(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Learn from at most ``max_examples`` rows of ``labels``, picked by a hash
    of their id. Rows without an id, a label or a document are left out."""
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
        .where("id is not null and toxic is not null")
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(max_examples)
    )
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, first = stems(batch["text"])
            terms = [repeated_terms(found[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"].cast(pa.int64()), batch["toxic"], pa.array(terms, pa.binary())], names=["id", "toxic", "terms"])

    rows = texts.mapInArrow(count, "id long, toxic int, terms binary").toArrow().combine_chunks().sort_by([("id", "ascending"), ("toxic", "ascending")])
    terms = [np.frombuffer(t, np.int64) for t in rows["terms"].to_pylist()]
    return ExampleIndex.fit(rows["id"].to_numpy(), rows["toxic"].to_numpy() == 1, terms)


def score_toxicity(documents: DataFrame, examples: ExampleIndex, text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """Score every text from 0 to 1; higher means likelier toxic.

    Returns the columns ``keep`` (all of ``documents`` by default) in the struct
    ``row``, ``score`` and ``evidence``, the ids of the nearest examples. Texts
    that share no term with any example, null and empty ones among them, have the
    rate of toxic examples without telling terms.
    """
    shared = documents.sparkSession.sparkContext.broadcast(examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in text_slices(batches):
            found, first = stems(batch["text"])
            scored = list(index.score([repeated_terms(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]))
            scores, evidence = zip(*scored, strict=True) if scored else ((), ())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], names=["row", "score", "evidence"])

    row = F.struct(*(keep or [F.col(f"`{c}`") for c in documents.columns])).alias("row")
    rows = documents.select(row, F.col(text).alias("text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double, evidence array<long>")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")

    def part(doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string").cast("binary")) % 3

    examples = fit_examples(documents, labels.where(part(F.col("doc_id")) != 1))
    scored = score_toxicity(documents, examples, keep=[F.col("doc_id")])
    return scored.select(
        "row.doc_id",
        F.coalesce(part(F.col("row.doc_id")) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"),
        "evidence",
    )
