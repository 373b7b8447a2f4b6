"""Source mixing and exact vector search."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm.mixing import mix_sources
from finlake.llm.vector_search import scaled_integers, top_k
from tests.llm.corpora import SCHEMA, corpus, documents


def targets(sizes: dict, share: float, weights: tuple) -> dict:
    """Fill by weight; whatever exceeds twice a source's size is dealt again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in free}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return out


@pytest.mark.parametrize("sources", [1, 4, 9])
def test_mix_meets_its_targets(spark, sources):
    texts = corpus(n=150)
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    by_source, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == size[r["row"]["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        assert r["row"]["size"] == "mine"
        by_source[r["row"]["source"]] += r["size"]
        taken[r["row"]["source"]] += r["taken"]
    want = targets(by_source, 1.5, (5, 2, 1))
    for r in rows:
        assert r["source_size"] == by_source[r["row"]["source"]]
        assert r["target"] == pytest.approx(want[r["row"]["source"]])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 1
    at = [r["position"] for r in rows if r["position"] is not None]
    assert at == sorted(at) and 0 <= at[0] and at[-1] < 1
    assert {r["row"]["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(5)).collect()} == {r["row"]["doc_id"]: r["taken"] for r in rows}


def test_heavy_sources_lead_the_training_order(spark):
    texts = ["word " * 20] * 300
    rows = [r for r in mix_sources(documents(spark, texts, 3)).collect() if r["position"] is not None]
    mean = {s: np.mean([p for r in rows if r["row"]["source"] == s for p in (r["position"], r["repeat_position"]) if p is not None]) for s in ("s1", None)}
    assert mean["s1"] < 0.5 < mean[None]


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mix_sources(documents(spark, [None, "", " "])).collect()
    assert [r["taken"] for r in blank] == [0, 0, 0]


def best(vectors: dict[int, list | None], query: int, k: int) -> list[tuple]:
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    scores = [(-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr("finlake.llm.vector_search.BLOCK_ROWS", 64)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 20))
    vectors: dict[int, list | None] = {i: [float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=20) * 0.2] for i in range(500)}
    # Ties, odd and missing vectors.
    vectors |= {i: vectors[i - 1] for i in range(11, 500, 50)}
    vectors |= {7: None, 17: [None] * 20, 27: [math.nan] * 20, 37: [math.inf] + [0.0] * 19, 40: [], 47: [1.0, 2.0], 60: [3.0, -1.0], 80: [0.0] * 20}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    rows = top_k(table.select("vec_id", scaled_integers(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0).collect()
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    for query in range(0, 500, 20):
        assert got[query] == best(vectors, query, 10)


def test_search_in_an_empty_table(spark):
    assert top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0
