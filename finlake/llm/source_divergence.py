"""How differently the sources of a language use its terms.

Every source is a sparse row of term shares. Its divergence from all its peers
is accumulated row by row: each term of the source is looked up in an index by
term and scattered into one sum per peer, so no pair of postings is written.
Terms that one or both sources lack are added as corrections, since smoothed
shares are never zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.tables import land, text_slices, word_pieces
from finlake.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARES = 1_000_000_000
# Letters A-Z and all characters beyond ASCII make up terms; A-Z count as a-z.
_FOLD = bytes(c if c >= 0x80 else c | 0x20 if chr(c).isalpha() else 0x20 for c in range(256))
# Distinct terms that a task counts before it passes them on.
MOST_COUNTED = 500_000
# Entries of the index that one task accumulates at a time.
BLOCK_ENTRIES = 1_000_000
_COUNTS = "lang string, source string, term string, n long, documents long"
_SUMS = "lang string, source string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and a row
    without a term for each language and source. Counts are passed on once there
    are more than ``most`` terms."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            terms = [None, *n]
            columns = [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string())]
            counts = [pa.array([0, *n.values()], pa.int64()), pa.array([0, *(documents[term] for term in n)], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names=["lang", "source", "term", "n", "documents"])
        held.clear()

    for part in text_slices(batches):
        texts = part["text"].cast(pa.large_binary()).to_pylist()
        for lang, source, text in zip(part["lang"].to_pylist(), part["source"].to_pylist(), texts, strict=True):
            n, documents = held.setdefault((lang, source), (Counter(), Counter()))
            distinct: set[bytes] = set()
            for terms in word_pieces(text.translate(_FOLD)):
                n.update(terms)
                distinct.update(terms)
            documents.update(distinct)
        if sum(len(n) for n, _ in held.values()) > most:
            yield from told()
    yield from told()


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term counted ``n`` times, in parts of a thousand
    million, rounded down and never below 1."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.lit(1).cast("long") + F.call_function("div", exact(F.lit(SHARES)) * exact(n + 2), exact(total + 2 * terms))


def difference(p, q):
    """Squared difference of two shares over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def _accumulate(index: pa.Table, groups: pa.Table) -> pa.Table:
    """The summed differences of every pair of sources over one block of terms.

    ``index`` has a row per term with its ``entries`` (source number and share),
    ``groups`` the ``source``, ``number`` and share of an absent term
    (``absent``) of every source of the language.
    """
    order = np.argsort(groups["number"].to_numpy())
    names, absent = groups["source"].take(pa.array(order)), groups["absent"].to_numpy()[order]
    lists = index["entries"].combine_chunks() if index.num_rows else pa.array([], pa.list_(pa.struct([("number", pa.int32()), ("share", pa.int64())])))
    entries = lists.flatten()
    peer, shares = entries.field("number").to_numpy().astype(np.int64), entries.field("share").to_numpy()
    size = lists.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    term = np.repeat(np.arange(len(size)), size)
    by_source = np.argsort(peer, kind="stable")
    bounds = np.searchsorted(peer[by_source], np.arange(len(absent) + 1))
    sums = np.zeros((len(absent), len(absent)), np.int64)
    for g in range(len(absent)):
        own = by_source[bounds[g] : bounds[g + 1]]
        both_absent = difference(absent[g], absent)
        # Terms of this source against peers that lack them, by distinct share.
        values, times = np.unique(shares[own], return_counts=True)
        lacking = np.zeros(len(absent), np.int64)
        for h in range(len(absent)):
            lacking[h] = (times * (difference(values, absent[h]) - both_absent[h])).sum()
        sums[g] += lacking + len(size) * both_absent
        sums[:, g] += lacking
        # Terms that peers have too.
        width = size[term[own]]
        at = np.repeat(start[term[own]] - np.cumsum(width) + width, width) + np.arange(width.sum())
        p, q, h = np.repeat(shares[own], width), shares[at], peer[at]
        np.add.at(sums[g], h, difference(p, q) - difference(p, absent[h]) - difference(absent[g], q) + both_absent[h])
    a, b = np.nonzero(~np.eye(len(absent), dtype=bool))
    lang = pa.repeat(groups["lang"][0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(sums[a, b])], names=["lang", "source", "item", "value"])


def source_divergences(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of all sources of each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` gives the divergence from every other source of the language, part
    ``term`` the ``top_terms`` terms that the source uses more than its language
    does. Terms in fewer than ``min_documents`` documents of a language don't
    count. Null columns are empty strings; a language without terms has
    divergences of 0, and an empty table gives no rows.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    most = MOST_COUNTED
    counted = rows.mapInArrow(lambda batches: _count_terms(batches, most), _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = land(counted, "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = land(terms.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    used = counts.join(kept, ["lang", "term"])

    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    groups = land(groups.withColumns({"number": number, "absent": absent}), "sources")

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    pairs = _pair_sums(shares, groups, blocks=1 + counts.count() // BLOCK_ENTRIES)
    value = F.expr("(p - q) * (p - q) div (p + q)")
    more_used = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), value.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = more_used.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    found = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).unionByName(top)
    return found.select("lang", "source", "part", "item", "value", "rank")


def _pair_sums(shares: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """Divergence of every ordered pair of sources, with the terms of each
    language dealt into ``blocks``."""
    index = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", F.col("p").alias("share"))).alias("entries"))
    index = index.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "entries")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    peers = groups.select("lang", every_block, "source", "number", "absent")

    def accumulate(index: pa.Table, peers: pa.Table) -> pa.Table:
        return _accumulate(index, peers)

    sums = index.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInArrow(accumulate, _SUMS)
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergences(read_table(spark, tables, "documents"))
