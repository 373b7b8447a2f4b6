"""What each quality filter removes, whatever order the filters run in.

Four filters judge a text by itself; the fifth removes texts that a document
with a smaller id has too. Copies are found with compressed tries of whole
texts, first within each task, then within ranges of text prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.tables import land, text_slices, word_pieces
from finlake.sources.tables import read_table

FEW_WORDS, REPETITIVE, SHOUTING, SYMBOLS, DUPLICATE = FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
# Bytes that continue a UTF-8 character.
_CONTINUING = bytes(range(0x80, 0xC0))

# Texts that one trie holds before it is emptied.
TRIE_BYTES = 32 << 20
# Lengths tried for the prefix that places a text, and the share of all texts
# from which a prefix is too common and a longer one is taken.
PREFIXES = [16, 64, 256, 1024]
COMMON_SHARE = 1 / 256
_ROWS = "doc_id long, source string, n long, failed string, text string"


def failed_filters(text: bytes) -> str:
    """The letters of the filters that a text fails by itself."""
    words, distinct = 0, set()
    for piece in word_pieces(text):
        words += len(piece)
        distinct.update(piece)
    characters = len(text.translate(None, _CONTINUING))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    judged = [
        (FEW_WORDS, words < MIN_WORDS),
        (REPETITIVE, 100 * len(distinct) < MIN_DISTINCT_PERCENT * words),
        (SHOUTING, 100 * capitals > MAX_CAPITAL_PERCENT * characters),
        (SYMBOLS, len(text.translate(None, _SYMBOLS)) < len(text)),
    ]
    return "".join(letter for letter, fails in judged if fails)


class Node:
    """A trie node: the bytes that lead to it, and at the end of a text the
    smallest id seen and the rows that have it, counted by source."""

    __slots__ = ("label", "children", "smallest", "rows", "failed")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.smallest = self.failed = None
        self.rows: dict[str | None, int] = {}


def common_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` agree with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes) -> Node:
        """The node at which ``text`` ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(child.label) + 500
                return child
            if not text.startswith(child.label, at):
                same = common_length(child.label, text, at)
                upper = node.children[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        return node

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        """Every text with the node at which it ends."""
        waiting = [(b"", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.smallest is not None:
                yield text, node
            waiting += [(text, child) for child in node.children.values()]


def _flag_copies(batches: Iterator[pa.RecordBatch], last: bool, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows whose text occurs with a smaller id fail the duplicate filter and
    lose their text. The others keep it for the next trie, unless this is the
    ``last``. A row without an id counts as larger than all. A trie is emptied
    once it holds ``most_bytes``."""
    trie, out, held = TextTrie(), [], 0

    def told() -> pa.RecordBatch:
        nonlocal out, held
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
        batch = pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "source", "n", "failed", "text"])
        out, held = [], 0
        return batch

    def tell(doc_id: float, rows: dict, failed: str, text: bytes | None) -> None:
        nonlocal held
        for source, n in rows.items():
            out.append((None if doc_id == math.inf else doc_id, source, n, failed, text))
            held += 200 + len(text or b"")

    def emptied() -> Iterator[pa.RecordBatch]:
        nonlocal trie
        for text, node in trie.texts():
            tell(node.smallest, node.rows, node.failed, None if last else text)
            if held > most_bytes // 8:
                yield told()
        trie = TextTrie()

    place = None
    for batch in batches:
        for part in text_slices([batch]):
            texts = part["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            columns = part.drop_columns("text").to_pydict()
            places = columns.get("place", [None] * len(texts))
            for text, here, doc_id, source, n, failed in zip(texts, places, *(columns[c] for c in ("doc_id", "source", "n", "failed")), strict=True):
                # Equal texts share a place, so the last trie is emptied between two.
                if trie.size > most_bytes and (not last or here != place):
                    yield from emptied()
                place = here
                node = trie.insert(text)
                if node.failed is None:
                    node.failed = failed_filters(text) if failed is None else failed
                doc_id = math.inf if doc_id is None else doc_id
                if node.smallest is None or doc_id < node.smallest:
                    tell(node.smallest, node.rows, node.failed + DUPLICATE, None)
                    node.smallest, node.rows = doc_id, {}
                if doc_id == node.smallest:
                    node.rows[source] = node.rows.get(source, 0) + n
                else:
                    tell(doc_id, {source: n}, node.failed + DUPLICATE, None)
            yield told()
    yield from emptied()
    yield told()


def place_texts(texts: DataFrame) -> DataFrame:
    """Deal texts out by ranges of their prefixes, equal ones to one place.

    The prefix is the shortest of ``PREFIXES`` that few texts begin with, so
    texts that start alike spread too; a hash of the text (``place``) parts
    those that share even the longest. At most 1 / ``COMMON_SHARE`` prefixes of
    each length are common, which bounds the list sent to all tasks.
    """
    lengths = F.array(*[F.struct(F.lit(n).alias("length"), F.xxhash64(F.substring("text", 1, n)).alias("key")) for n in PREFIXES[:-1]])
    counted = texts.select(F.explode(lengths).alias("prefix")).groupBy("prefix").count()
    least = max(100, COMMON_SHARE * texts.count())
    common: dict[int, list[int]] = {n: [] for n in PREFIXES}
    for row in counted.where(F.col("count") > least).select("prefix.length", "prefix.key").collect():
        common[row.length].append(row.key)
    prefix: Column = F.substring("text", 1, PREFIXES[-1])
    for n in reversed(PREFIXES[:-1]):
        if common[n]:
            prefix = F.when(F.xxhash64(F.substring("text", 1, n)).isin(common[n]), prefix).otherwise(F.substring("text", 1, n))
        else:
            prefix = F.substring("text", 1, n)
    placed = texts.withColumns({"prefix": prefix, "place": F.xxhash64("text")})
    return placed.repartitionByRange("prefix", "place").sortWithinPartitions("prefix", "place").drop("prefix")


def failures(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The filters that documents fail: ``doc_id``, ``source``, ``failed`` (their
    letters in order) and ``n``, how many equal rows this stands for.

    A null text is empty. Rows equal in id are no copies of each other; a row
    without an id is a copy if any row with an id has its text.
    """
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.lit(1).cast("long").alias("n"), F.lit(None).cast("string").alias("failed"), F.col(text).alias("text"),
    )
    most = TRIE_BYTES
    # A text that fills a third of the table leaves each task as one row.
    within = land(rows.mapInArrow(lambda batches: _flag_copies(batches, False, most), _ROWS), "texts")
    across = place_texts(within.where("text is not null")).mapInArrow(lambda batches: _flag_copies(batches, True, most), _ROWS)
    return within.where("text is null").unionByName(across).drop("text")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of the filters.

    One row per ``part`` (source; null is the empty one), ``filter_order`` and
    ``step``. Of the documents of the part, ``kept`` pass all filters up to this
    one, ``removed`` fail this one first, ``redundant`` fail it after another,
    and ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` count
    removed documents that ``labels`` marks so; a document labelled more than
    once is marked if one label marks it. ``shapley`` sums ``removed`` of the
    filter over all orders. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failures(documents).join(marks, "doc_id", "left")
    counted_if = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).cast("long")
    classes = marked.groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed").agg(
        F.sum("n").alias("n"), counted_if(F.col("good")).alias("good"), counted_if(F.col("toxic")).alias("toxic")
    )
    orders = F.lit(" ".join("".join(order) for order in permutations(FILTERS)))
    steps = classes.select("*", F.explode(F.split(orders, " ")).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.expr("substring(filter_order, step, 1)")
    fails = F.contains("failed", own)
    gone = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")
    # Among k failed filters, each comes first in one of k orders.
    removing_orders = F.expr(f"n * {math.factorial(len(FILTERS))} div greatest(length(failed), 1)")
    return steps.groupBy("part", "filter_order", "step").agg(
        counted_if(~gone & ~fails).alias("kept"),
        counted_if(~gone & fails).alias("removed"),
        counted_if(gone & fails).alias("redundant"),
        counted_if(F.col("failed") == own).alias("unique_fails"),
        counted_if(~gone & fails, "good").alias("good_lost"),
        counted_if(~gone & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, removing_orders).otherwise(0)).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the filters over all documents."""
    return audit_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
