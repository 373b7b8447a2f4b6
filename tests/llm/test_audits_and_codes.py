"""Filter audit, source divergence and one-bit search against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm import filter_audit, source_divergence
from finlake.llm.filter_audit import TextTrie, audit_filters, filter_interactions
from finlake.llm.one_bit_search import nearest_embeddings, nearest_neighbours
from finlake.llm.source_divergence import divergence_audit, source_divergences
from finlake.sources.tables import read_table
from tests.llm.corpora import SCHEMA, corpus, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected_audit(docs: list, labels: list) -> set:
    smallest: dict = {}
    for d in docs:
        if d.doc_id is not None:
            smallest[d.text or ""] = min(smallest.get(d.text or "", math.inf), d.doc_id)
    good, toxic = ({r.doc_id for r in labels if r[c] == 1 and r.doc_id is not None} for c in ("quality", "toxic"))
    parts = defaultdict(list)
    for d in docs:
        text = d.text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": smallest.get(text, math.inf) < (math.inf if d.doc_id is None else d.doc_id),
        }
        parts[d.source or ""].append((d.doc_id, {k for k, v in fails.items() if v}))
    out = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                gone = [bool(f & set(order[: step - 1])) for _, f in rows]
                removed = [i for (i, f), g in zip(rows, gone, strict=True) if letter in f and not g]
                shapley[letter] += len(removed)
                out[part, "".join(order), step] = [
                    sum(not g and letter not in f for (_, f), g in zip(rows, gone, strict=True)),
                    len(removed),
                    sum(g and letter in f for (_, f), g in zip(rows, gone, strict=True)),
                    sum(f == {letter} for _, f in rows),
                    sum(i in good for i in removed),
                    sum(i in toxic for i in removed),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {(*k, *v) for k, v in out.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_filter_audit_matches_brute_force(spark, request, tables):
    base = request.getfixturevalue(tables)
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source").collect()
    rows = filter_interactions(spark, base).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == expected_audit(docs, read_table(spark, base, "labels").collect())


def test_filter_audit_of_copies_without_ids_and_small_tries(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 2000)
    texts = corpus() * 3
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id") % 150))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1), (20, None, 1)], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit_filters(docs, labels).collect()} == expected_audit(docs.collect(), labels.collect())
    assert audit_filters(docs.limit(0), labels.limit(0)).collect() == []


def test_common_prefixes_are_lengthened(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COMMON_SHARE", 0.2)
    texts = [("same beginning " * 30) + str(i % 400) for i in range(500)]
    docs, labels = documents(spark, texts), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit_filters(docs, labels).collect()} == expected_audit(docs.collect(), [])


def test_trie_keeps_texts_apart():
    trie = TextTrie()
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abc", "é".encode(), "è".encode()]
    for i, text in enumerate(texts):
        node = trie.insert(text)
        node.smallest = i if node.smallest is None else node.smallest
    assert {text: node.smallest for text, node in trie.texts()} == {t: texts.index(t) for t in texts}


def expected_divergence(docs: list, least: int, top: int) -> set:
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for d in docs:
        lang, source = d.lang or "", d.source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(d.text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(key):
            total = sum(counts[key][t] for t in kept)
            return {t: 1 + 10**9 * (counts[key][t] + 2) // (total + 2 * len(kept)) for t in kept}

        of = {s: shares((lang, s)) for s in sources}
        whole = shares(lang)
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(apart(of[s][t], of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(of[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_divergence_matches_brute_force(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = divergence_audit(spark, base).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == expected_divergence(read_table(spark, base, "documents").collect(), 10, 10)


def test_divergence_in_many_blocks_and_without_terms(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", 50)
    monkeypatch.setattr(source_divergence, "MOST_COUNTED", 20)
    docs = documents(spark, corpus(n=120), sources=9)
    lonely = spark.createDataFrame([(1, "x y", "xx", "a", 3, ""), (2, None, "xx", None, 0, ""), (3, "z", None, "only", 1, "")], SCHEMA)
    docs = docs.unionByName(lonely)
    assert {tuple(r) for r in source_divergences(docs, 3, 4).collect()} == expected_divergence(docs.collect(), 3, 4)
    assert source_divergences(docs.limit(0)).collect() == []


def exact_neighbours(rows: list, is_query, k: int) -> dict:
    usable = [(r.vec_id, np.array(r.embedding, float)) for r in rows if r.vec_id is not None and r.embedding and None not in r.embedding]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    out = {}
    for q, v in usable:
        if is_query(q):
            near = sorted((float(np.sqrt(((v - w) ** 2).sum())), i) for i, w in usable if i != q and len(w) == len(v))[:k]
            out[q] = near
    return out


def recall(rows: list, exact: dict) -> float:
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.score, r.vec_id))
    assert all(len(found[q]) == len(near) and found[q] == sorted(found[q]) for q, near in exact.items())
    hits = sum(len({i for _, i in near} & {i for _, i in found[q]}) for q, near in exact.items())
    return hits / max(1, sum(map(len, exact.values())))


def test_one_bit_codes_find_the_nearest(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").collect()
    assert recall(nearest_embeddings(spark, sf001).collect(), exact_neighbours(rows, lambda i: i % 100 == 0, 10)) > 0.99


def test_one_bit_codes_of_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [*(rng.standard_normal((3000, 24)) + 5).tolist(), *[[1.0] * 24] * 900, [0.0] * 24, None, [float("nan")] * 24, [None] * 24, [1e200] * 24, [-1e200] * 24]
    vectors += [[2.0], [3.0], [5.0], []]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 4, k=7).collect()
    exact = exact_neighbours(table.collect(), lambda i: i % 50 == 4, 7)
    assert recall(found, exact) > 0.99
    hot = next(q for q in exact if 3000 <= q < 3900)
    assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == hot] == exact[hot]
    assert nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
