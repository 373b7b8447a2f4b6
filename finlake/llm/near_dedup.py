"""Near-duplicate groups by circulant MinHash and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.hashing import mix, shingle_hashes, word_hashes
from finlake.llm.tables import land, text_slices
from finlake.operators.graph import connected_components
from finlake.sources.tables import read_table

WORDS = 5
# Twenty bands of four: of pairs with a similarity of 0.8, all but about one in
# 38,000 share a band themselves (one in 2.5 million at 0.85), and more are
# joined through other copies.
BANDS = 20
BAND_ROWS = 4
# Shingles whose values are computed at a time, which bounds memory.
SLICE = 1 << 14
# Shingles of one part of a family; larger families are compared part by part.
PART_SHINGLES = 1_500_000


def signature(shingles: np.ndarray) -> np.ndarray:
    """BANDS * BAND_ROWS MinHash values of a set of 64-bit hashes.

    Two permutations serve for all values: the first scatters the shingles over
    the places 0 to 2**32 - 1, the second orders the places, and value k uses it
    shifted circularly by k places.
    """
    lowest = [_lowest(shingles[start : start + SLICE]) for start in range(0, len(shingles), SLICE)]
    return np.min(lowest, axis=0)


def _lowest(shingles: np.ndarray) -> np.ndarray:
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    x = places[None, :] - np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x.min(axis=1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of every text, sorted; null and blank texts have none."""
    words, first = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], WORDS)) for a, b in zip(first[:-1], first[1:], strict=True)]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch["text"])
        size = np.array([len(s) for s in sets], np.int64)
        digest = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).view(np.int64)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        for i, s in enumerate(sets):
            if len(s):
                values = signature(s).astype(np.uint64).reshape(BANDS, BAND_ROWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for column in values.T:
                    key = mix(key ^ column) + column
                bands[i] = key
        listed = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(size), pa.array(digest[:, 0]), pa.array(digest[:, 1]), listed], names=["id", "n_shingles", "sum_a", "sum_b", "bands"])


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Compares the sets of five-word shingles of whole texts (all words, if there
    are fewer). Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``kept``, true for the
    one document that stands for the group. Null and blank texts are linked with
    nothing, and neither are rows without an id, whose ``component_id`` is null;
    both are kept. Rows that share an id count as one document.

    Texts with equal sets collapse to one before anything is compared. Texts
    that share a band form families; every text goes to its family once, and all
    members are compared there on their full sets, without listing pairs. Families
    that chance chains to more than a task can hold are compared band by band.
    """
    docs = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = land(docs.mapInArrow(_signatures, "id long, n_shingles long, sum_a long, sum_b long, bands array<long>"), "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    linkable = signed.where("id is not null and n_shingles > 0")
    # One text stands for all with the same set; its bands are theirs too.
    classes = land(linkable.groupBy(*same).agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "shingle-classes")

    banded = classes.select(F.col("first_id").alias("id"), F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = banded.join(lowest, "band").where("id != low").select(F.col("id").alias("src"), F.col("low").alias("dst")).distinct()
    families = connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("family"))
    sized = classes.select(F.col("first_id").alias("id"), "n_shingles")
    groups = _groups_to_compare(land(families.join(sized, "id"), "families"), banded)
    links = land(_link_groups(docs, groups, percent), "links")

    split = links.where("not whole").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    found = links.where("whole").select("id", "root")
    if not split.isEmpty():
        found = found.unionByName(connected_components(split).select(F.col("node").alias("id"), F.col("component").alias("root")))
    groups = classes.join(found.withColumnRenamed("id", "first_id"), "first_id", "left").select(*same, F.coalesce("root", "first_id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.join(groups, same, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _groups_to_compare(families: DataFrame, banded: DataFrame) -> DataFrame:
    """The groups whose members are compared with each other: ``id``, ``family``,
    ``band`` and ``n_shingles``.

    A family is one group, without a band, if a task can hold it. Else each of its
    bands is one, since a link needs a shared band; bands with the same members
    count once.
    """
    sized = families.groupBy("family").agg((F.sum("n_shingles") > PART_SHINGLES).alias("large"))
    marked = families.join(sized, "family")
    groups = marked.where("not large").select("id", "family", F.lit(None).cast("long").alias("band"), "n_shingles")
    if sized.where("large").isEmpty():
        return groups
    shared = land(marked.where("large").join(banded, "id").select("id", "family", "band", "n_shingles"), "shared-bands")
    members = shared.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("all"))
    once = members.where("n > 1").groupBy("n", "low", "all").agg(F.min("band").alias("band")).select("band")
    return land(groups.unionByName(shared.join(once, "band", "left_semi")), "groups")


def _link_groups(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``id``, ``root`` (the smallest id linked to it in its group) and ``whole``:
    whether one task compared its whole family.

    A group of more than one part is compared by pairs of parts, each pair in a
    task of its own. What several tasks find for a family is still to be joined.
    """
    key = F.struct("family", "band").alias("group")
    grouped = groups.select("id", key, "n_shingles")
    parts = grouped.groupBy("group").agg(F.ceil(F.sum("n_shingles") / F.lit(PART_SHINGLES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = grouped.join(parts, "group").withColumn("part", part).drop("n_shingles")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    # Members can be a large share of all rows: merged at every size, not broadcast.
    texts = docs.join(members.hint("merge"), "id").dropDuplicates(["id", "group"]).withColumn("pair", F.explode(pairs))
    whole = (F.col("parts") == 1) & F.col("group.band").isNull()

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("id")
        sets = []
        for start in range(0, len(group), 1024):
            sets += shingle_sets(group["text"].slice(start, 1024).combine_chunks())
        ids = group["id"].to_numpy()
        return pa.table({"id": ids, "root": ids[link_sets(sets, percent)], "whole": group["whole"]})

    return texts.select("id", "text", "group", "pair", whole.alias("whole")).groupBy("group", "pair").applyInArrow(link, "id long, root long, whole boolean")


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the index of the first one that it is linked to, directly
    or through others.

    Each set in turn counts what it shares with all sets not yet reached, by
    way of an index from elements to sets that shrinks with them.
    """
    root = np.full(len(sets), -1)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(owner) else owner
    begin = np.concatenate(([0], np.cumsum(size)))
    order = np.argsort(codes, kind="stable")
    holder, at = owner[order], np.searchsorted(codes[order], np.arange(codes.max(initial=-1) + 2))
    indexed = left = len(sets)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        left -= 1
        queue = [seed]
        while queue and left:
            if left * 2 < indexed:
                open_ = root[holder] < 0
                at = np.concatenate(([0], np.cumsum(open_)))[at]
                holder, indexed = holder[open_], left
            one = queue.pop()
            mine = codes[begin[one] : begin[one + 1]]
            low, count = at[mine], at[mine + 1] - at[mine]
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            shared = np.bincount(holder[np.repeat(low, count) + within], minlength=len(sets))
            near = np.flatnonzero((root < 0) & (shared > 0) & (100 * shared >= percent * (size + size[one] - shared)))
            root[near] = seed
            left -= len(near)
            queue += near.tolist()
    return root


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))
