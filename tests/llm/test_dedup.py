"""Deduplication against plain Python versions of the same rules."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_duplicates
from finlake.llm import near_dedup
from finlake.llm.hashing import word_hashes
from finlake.llm.line_dedup import LineIndex, drop_repeated_lines, line_keys
from finlake.llm.near_dedup import BAND_ROWS, BANDS, link_sets, near_duplicates, signature
from finlake.llm.passage_dedup import SuffixIndex, drop_repeated_passages
from finlake.llm.runs import SortedRuns
from tests.llm.corpora import SCHEMA, corpus, documents


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_match_all_pairs(spark):
    texts = corpus()
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    want = components(sets, 85)
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts) and len(set(want.values())) < len(texts) - 5
    for i, group in want.items():
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(sets[i]), group, i == group)


def test_near_duplicates_of_a_large_family_are_found_part_by_part(spark, monkeypatch):
    monkeypatch.setattr("finlake.llm.near_dedup.PART_SHINGLES", 300)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 100, 5)]
    want = components({i: shingles(t) for i, t in enumerate(texts)}, 85)
    got = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_corpus_keeps_one_of_two_texts_with_a_similarity_above_four_fifths(spark):
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base), " ".join([*base[:50], "one", "two", "three", "four", "five", *base[55:]]), " ".join([*base[:70], *[f"x{i}" for i in range(30)]])]
    one, other, third = (shingles(t) for t in texts)
    assert 0.8 <= len(one & other) / len(one | other) < 0.85 and len(one & third) / len(one | third) < 0.8
    assert sorted(r["doc_id"] for r in drop_near_duplicates(spark, documents(spark, texts), "").collect()) == [0, 2]


def test_bands_miss_few_pairs_at_the_lowest_similarity():
    assert (1 - 0.8**BAND_ROWS) ** BANDS < 1 / 30_000


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (5, text), (5, text), (3, text), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"], r["kept"]) for r in got) == [(-1, None, True), (3, 3, True), (5, 3, False), (5, 3, False), (9, 9, True)]


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 1 << 62, 4000).astype(np.uint64), rng.integers(0, 1 << 62, 1000).astype(np.uint64)
    same = [np.mean(signature(shared[k : k + 400]) == signature(np.append(shared[k : k + 400], own[:100]))) for k in range(0, 3600, 100)]
    assert np.mean(same) == pytest.approx(0.8, abs=0.05)


def test_link_sets_follows_chains():
    sets = [np.arange(i, i + 20) for i in range(0, 20)] + [np.arange(500, 510), np.arange(0)]
    assert link_sets(sets, 85).tolist() == [0] * 20 + [20, 21]


def removed_passages(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    count = Counter(t[p : p + length] for t in data for p in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for p in range(len(t) - length + 1):
            if count[t[p : p + length]] > 1:
                gone[p : p + length] = True
        kept = bytes(b for b, g in zip(t, gone[:-1], strict=True) if not g)
        out.append((len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), kept))
    return out


@pytest.mark.parametrize("batches", [1, 3, 4])
def test_repeated_passages_match_all_substrings(spark, batches):
    texts = corpus(seed=batches)
    want = removed_passages(texts, 400)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeated_passages(documents(spark, texts), batches=batches).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert 0 < sum(w[1] for w in want) < sum(w[0] for w in want)


def test_repeated_passages_of_short_length(spark):
    texts = ["abcabcabcabc" * 3, "xx" * 30, "the quick brown fox jumps over it", "a quick brown fox jumps over us", None]
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeated_passages(documents(spark, texts), length=12, core=4).collect()}
    assert [got[i] for i in range(len(texts))] == removed_passages(texts, 12)


def line_key(line: str) -> str:
    return lower(line).strip(" \t\n\v\f\r")


def test_repeated_lines_match_plain_counting(spark):
    texts = corpus()
    found = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            found[line_key(line)].add(i)
    common = {k for k, docs in found.items() if k and len(docs) >= 10}
    assert common
    got = {r["row"]["doc_id"]: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if line_key(x) not in common]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert got[i]["row"]["text"] == t and got[i]["row"]["size"] == "mine"


def test_line_index_counts_only_lines_not_yet_common(spark):
    index = LineIndex(spark, min_documents=2)
    first = line_keys(documents(spark, ["a\nb", "b\nc"]))
    second = line_keys(documents(spark, ["C \nd", " b"]))
    assert index.rare(first).count() == 4
    index.add(first)
    assert index.rare(second).count() == 2 and index.frequent().count() == 1
    index.add(second)
    assert index.frequent().count() == 2
    assert {r["n"] for r in index.counts.totals().collect()} == {1, 2}


def test_texts_of_many_common_lines_take_seconds(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    started = time.monotonic()
    got = drop_repeated_lines(documents(spark, [text + f"\nown {i}" for i in range(12)])).select("kept_text", "n_dropped").collect()
    assert sorted(r["kept_text"] for r in got) == sorted(f"own {i}" for i in range(12)) and {r["n_dropped"] for r in got} == {60_000}
    assert time.monotonic() - started < 60


def test_unlike_texts_that_chance_chains_are_compared_by_band(spark, monkeypatch):
    """Pages that share boilerplate: similarity near 0.42, and two true copies."""
    monkeypatch.setattr("finlake.llm.near_dedup.PART_SHINGLES", 5000)
    shared = [f"s{i}" for i in range(120)]
    texts = [" ".join([*shared, *[f"t{n}x{i}" for i in range(80)]]) for n in range(200)]
    texts += [texts[7] + " more", texts[150] + " more"]
    sets = [shingles(t) for t in texts]
    assert 0.38 < len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.45
    compared = []
    link = near_dedup._groups_to_compare
    monkeypatch.setattr(near_dedup, "_groups_to_compare", lambda *args: compared.append(link(*args)) or compared[-1])
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: {200: 7, 201: 150}.get(i, i) for i in range(202)}
    sizes = [r["count"] for r in compared[0].groupBy("family", "band").count().collect()]
    assert sum(n * n for n in sizes) < 200 * 200 / 2


def test_runs_merge_on_levels_of_equal_size(spark):
    runs = SortedRuns(spark, "test")
    for i in range(5):
        runs.add(spark.createDataFrame([(i, 1), (100, 2)], "key long, n long"))
    assert sorted(runs.levels) == [0, 2]
    assert {r["key"]: r["n"] for r in runs.totals().collect()} == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 100: 10}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert drop_repeated_passages(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0


def test_long_patterns_of_two_letters_have_their_own_hashes():
    # A known pattern whose sums modulo a power of two fall together.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = pattern.translate(str.maketrans("ab", "ba"))
    found, first = word_hashes(pa.array([f"{pattern} {other} {pattern} x", None]))
    assert found[0] == found[2] != found[1] and first.tolist() == [0, 4, 4]


def test_old_blocks_learn_of_later_copies(spark):
    # Entries are core, stretch, n and block; each row of the list is a batch.
    batches = [[(1, 10, 1, 0), (2, 20, 1, 0)], [(3, 30, 2, 1)], [(1, 10, 1, 2)], [(2, 21, 1, 3), (4, 40, 1, 3)], [(1, 11, 1, 4)], [(5, 50, 1, 5)]]
    index = SuffixIndex(spark)
    for batch in batches:
        index.add(spark.createDataFrame(batch, "core long, stretch long, n int, block long"))
        assert all(len(arrays) <= 2 for arrays in index.levels.values())
    assert max(index.levels) == 2
    got = {(r.block, r.stretch): (r.whole, r.listed) for r in index.matches().collect()}
    assert got == {
        (0, 10): (True, True), (2, 10): (True, False), (4, 11): (False, True),
        (0, 20): (False, True), (3, 21): (False, True), (1, 30): (True, False),
    }
    index.remove()
    assert not index.levels and not index.found
