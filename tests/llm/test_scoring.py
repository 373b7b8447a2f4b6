"""Language-model and toxicity scores, licences, fingerprints and pieces."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm.language_model import HELD_OUT, TRAINING, TUNING, fit_weights, score_texts
from finlake.llm.licence_texts import LICENCE_TEXTS
from finlake.llm.licences import LICENCE_WORDS, licence_digests, scan_licences
from finlake.llm.piece_sampling import Pieces, default_model, sample_pieces
from finlake.llm.toxicity import ExampleIndex, fit_examples, score_toxicity
from finlake.llm.winnowing import GRAM, WINDOW, fingerprint, hashes, likeness, places
from tests.llm.corpora import SCHEMA, corpus, documents, odd_texts, words


def tokens(text: str | None) -> list[str | None]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_base_scores_match_plain_counts_and_the_model_beats_them(spark):
    texts = corpus(n=120)
    kind = F.when(F.col("doc_id") % 5 == 0, HELD_OUT).when(F.col("doc_id") % 5 == 1, TUNING).otherwise(TRAINING)
    got = {r["doc_id"]: r for r in score_texts(documents(spark, texts), kind).collect()}
    seen = Counter(t for i, text in enumerate(texts) if i % 5 for t in tokens(text))
    total = sum(seen.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own)
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (i % 5 == 0, len(own), sum(t in seen for t in own), total)
        assert row["base_score"] == pytest.approx(base)
        assert -math.inf < row["score"] <= 0
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_model_is_a_distribution_over_next_words(spark):
    # Made-up training texts; every possible second word is scored in turn.
    training = ["a b", "a c", "a b", "b c a"] * 5
    asked = ["a a", "a b", "a c", "a", "a unseen"]
    rows = documents(spark, training + asked)
    kind = F.when(F.col("doc_id") >= len(training), HELD_OUT).when(F.col("doc_id") % 4 == 0, TUNING).otherwise(TRAINING)
    got = {r["doc_id"]: r["score"] for r in score_texts(rows, kind).collect()}
    # After "a" comes a, b, c, the end or something new; the end then follows.
    first = {t: got[len(training) + i] for i, t in enumerate(asked)}
    assert first["a b"] > first["a a"] and first["a b"] > first["a unseen"]


def test_no_weight_is_lost_after_words_never_seen():
    bucket, pair = np.array([0, 5, 5]), np.array([-(1 << 14), 0, -8])
    weights = fit_weights(bucket, pair, np.array([8, 8, 16]), np.array([5, 100, 100]), 1000, 50)
    assert weights[0, 0] == 0 and weights.sum(axis=1) == pytest.approx(np.ones(65))


def test_weights_follow_the_better_estimate():
    n = np.array([90, 10])
    weights = fit_weights(np.array([5, 5]), np.array([-1, -(1 << 14)]), np.array([8, 8]), n * 100, tokens=10_000, types=100)
    assert weights[5, 0] > 0.8 and np.allclose(weights.sum(axis=1), 1) and (weights.ravel()[1:] > 0).all()


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(5)
    # Stems 0 to 39 are frequent, the others rare, as in texts.
    texts = [np.unique(np.append(rng.choice(40, rng.integers(0, 7)), 40 + rng.zipf(1.3, rng.integers(0, 9)) % 5000)).astype(np.int64) for _ in range(900)]
    toxic = np.array([bool(len(t)) and t[0] < 4 for t in texts])
    index = ExampleIndex.fit(np.arange(900), toxic, texts)
    assert len(index.terms.telling) and len(index.frequent)
    vectors = np.zeros((900, len(index.terms.known) + len(index.terms.telling)))
    for row, text in zip(vectors, texts, strict=True):
        at, weight = index.terms.weigh(text)
        row[at] = weight
        assert not len(text) or (row**2).sum() == pytest.approx(1)
    asked = [*texts[:300], np.array([3, 7, 9_999]), np.array([9_999]), np.zeros(0, np.int64)]
    weighed = [index.terms.weigh(text) for text in asked]
    for (at, weight), (rows, cosines) in zip(weighed, index.nearest(weighed, 9), strict=True):
        every = np.round(vectors[:, at] @ weight, 12)
        best = [i for i in np.lexsort((np.arange(900), -every))[:9] if every[i] > 0]
        assert index.ids[rows].tolist() == best
        assert np.allclose(cosines, every[best])


def test_copies_of_a_toxic_text_are_found_without_telling_terms(spark):
    # One example is labelled toxic though its words are like all others.
    texts = corpus(n=300)
    n = len(texts)
    texts[7] = " ".join(words(random.Random(9), 60))
    docs = documents(spark, [*texts, texts[7], texts[7] + " more"])
    labels = spark.createDataFrame([(i, int(i == 7)) for i in range(n)], "doc_id long, toxic int")
    rows = {r["row"]["doc_id"]: r for r in score_toxicity(docs, fit_examples(docs, labels)).collect()}
    assert [i for i, r in sorted(rows.items()) if r["score"] >= 0.7] == [7, n, n + 1]
    assert all(rows[i]["evidence"][0] == 7 for i in (7, n, n + 1))


def test_toxicity_on_held_out_texts(spark):
    # The insults are invented words.
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        own, toxic = words(rng, rng.randint(0, 80)), i % 5 == 0
        if toxic:
            own.insert(rng.randint(0, len(own)), rng.choice(["Zwurblig", "zwurbligs!", "kwopper,", "kwopperish"]))
        texts.append(" ".join(own))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (7_000_000, 1), (3, None)]
    docs = documents(spark, texts)
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    examples = fit_examples(docs, table.where("doc_id is null or doc_id % 3 != 1"))
    got = {r["row"]["doc_id"]: r for r in score_toxicity(docs, examples).collect()}
    for i in range(1, 600, 3):
        assert (got[i]["score"] >= 0.7) == (i % 5 == 0)
    assert all(len(got[i]["evidence"]) for i in range(0, 600, 5))


def test_toxicity_without_labels_and_with_odd_texts(spark):
    docs = documents(spark, odd_texts())
    examples = fit_examples(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = score_toxicity(docs, examples).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r["score"] < 0.7 for r in rows)


def test_copyright_notices_of_any_length_are_left_out(spark):
    # The holders are made up for the test.
    holders = ", ".join(f"Made-Up Holder {i} of Nowhere" for i in range(40))
    mit = LICENCE_TEXTS["MIT"][0]
    texts = [f"Copyright (c) 2020 {holders}\n\n{mit}", f"Copyright 2019-2021 {holders} {mit}"]
    assert [r["licence"] for r in scan_licences(documents(spark, texts), licence_digests(spark)).collect()] == ["MIT", "MIT"]


def test_every_known_text_has_a_licence_word():
    assert all(re.search(LICENCE_WORDS, text.lower()) for known in LICENCE_TEXTS.values() for text in known)


def test_licences_are_found_in_other_spelling_and_dress(spark):
    mit = LICENCE_TEXTS["MIT"][1]
    dressed = "Copyright (c) 2031 A. Made-Up Name\n\n" + mit.upper().replace(",", " ,").replace("\n", "\r\n  ")
    british = LICENCE_TEXTS["MIT"][0].replace("sublicense", "sublicence")
    texts = [mit, dressed, british, mit + " except on Sundays", "text\n  released under the MIT licence\nmore", *odd_texts()]
    got = {r["doc_id"]: r for r in scan_licences(documents(spark, texts), licence_digests(spark)).collect()}
    assert [got[i]["licence"] for i in range(5)] == ["MIT", "MIT", "MIT", None, None]
    assert got[4]["notices"] == ["MIT"]
    assert all(got[i]["licence"] is None and got[i]["notices"] == [] for i in range(5, len(texts)))


def test_full_texts_of_long_licences_are_known(spark):
    names = ["Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0"]
    texts = [max(LICENCE_TEXTS[name], key=len) for name in names]
    assert min(len(t) for t in texts) > 5000
    got = {r["doc_id"]: r["licence"] for r in scan_licences(documents(spark, texts), licence_digests(spark)).collect()}
    assert [got[i] for i in range(len(names))] == names


def test_licences_match_however_their_lines_break(spark):
    names, texts = [], []
    for name, known in LICENCE_TEXTS.items():
        for text in known:
            line = " ".join(text.split())
            wrapped = "\n\n".join(textwrap.fill(p, 80, break_on_hyphens=False, break_long_words=False) for p in re.split(r"\n\s*\n", text))
            # The holder is made up for the test.
            texts += [wrapped, line, textwrap.fill(line, 61, break_on_hyphens=False, break_long_words=False), f"Copyright (c) 2020 A. Made-Up Name {line}", f"Copyright 2020 A. Made-Up Name\n\n{text}"]
            names += [name] * 5
    texts += ["Copyright (c) 2020 A. Made-Up Name\n\nPay first.\n\n" + LICENCE_TEXTS["MIT"][0], LICENCE_TEXTS["ISC"][0].replace("copyright notice and this permission notice", "")]
    got = {r["doc_id"]: r["licence"] for r in scan_licences(documents(spark, texts), licence_digests(spark)).collect()}
    assert [(i, names[i], texts[i][:80]) for i in range(len(names)) if got[i] != names[i]] == []
    assert [got[i] for i in range(len(names), len(texts))] == [None, None]


def test_fingerprints_select_rightmost_minima_of_all_windows(spark):
    texts = corpus()[:40]
    rows = documents(spark, texts).select("doc_id", "text", fingerprint(F.col("text")).alias("f"))
    rows = rows.select("doc_id", places(F.col("f")).alias("places"), hashes(F.col("f")).alias("hashes"))
    every = documents(spark, texts).select("doc_id", fingerprint(F.col("text"), window=1).alias("f")).select("doc_id", places(F.col("f")).alias("places"), F.transform("f", lambda x: F.shiftright(x, 24)).alias("hashes"))
    grams = {r["doc_id"]: dict(zip(r["places"], r["hashes"], strict=True)) for r in every.collect()}
    for row in rows.collect():
        own = [grams[row["doc_id"]][i] for i in range(len(grams[row["doc_id"]]))]
        want = []
        for start in range(max(1, len(own) - WINDOW + 1) if own else 0):
            window = own[start : start + WINDOW]
            want.append(start + max(i for i, h in enumerate(window) if h == min(window)))
        assert row["places"] == list(dict.fromkeys(want))


def test_shared_runs_are_always_in_both_fingerprints(spark):
    rng = random.Random(4)
    shared = words(rng, GRAM + WINDOW - 1)
    pairs = [(" ".join(words(rng, i) + shared + words(rng, 9)), " ".join(words(rng, 5) + shared + words(rng, i))) for i in range(30)]
    table = spark.createDataFrame(pairs, "a string, b string")
    near = table.select(likeness(hashes(fingerprint(F.col("a"))), hashes(fingerprint(F.col("b")))).alias("near"))
    assert all(0 < r["near"] <= 1 for r in near.collect())
    empty = spark.createDataFrame([("", None), ("", "a")], "a string, b string").select(likeness(hashes(fingerprint(F.col("a"))), hashes(fingerprint(F.col("b")))).alias("near"))
    assert [r["near"] for r in empty.collect()] == [1.0, 0.0]


def test_shared_unspaced_passages_match_at_any_offset(spark):
    rng = random.Random(5)
    # Made-up runs of Chinese characters.
    run = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n)) for n in (40, 40, 40)]
    pairs = [(run[0][:i] + run[1], run[2][:5] + run[1] + run[0][:i]) for i in range(13)]
    near = spark.createDataFrame(pairs, "a string, b string").select(likeness(hashes(fingerprint(F.col("a"))), hashes(fingerprint(F.col("b")))).alias("near"))
    assert all(r["near"] > 0.2 for r in near.collect())


def test_pieces_decode_to_the_text_and_repeat_by_key(spark):
    texts = corpus()
    docs = documents(spark, texts)
    one = {r["row"]["doc_id"]: r for r in sample_pieces(docs, F.col("doc_id"), default_model()).collect()}
    again = {r["row"]["doc_id"]: r for r in sample_pieces(docs.repartition(7), F.col("doc_id"), default_model()).collect()}
    other = {r["row"]["doc_id"]: r for r in sample_pieces(docs, F.lit("other"), default_model()).collect()}
    assert all(r["lossless"] for r in [*one.values(), *other.values()])
    assert {i: r["pieces"] for i, r in one.items()} == {i: r["pieces"] for i, r in again.items()}
    assert sum(one[i]["pieces"] != other[i]["pieces"] for i in one) > len(texts) / 2


def test_pieces_are_decoded_by_the_library_too():
    from sentencepiece import SentencePieceProcessor

    model, pieces = SentencePieceProcessor(model_file=default_model()), Pieces.load(default_model())
    for text in ["Hello  world", "tabs\tand\nlines", "naïve 日本語 😀", "x"]:
        ids, _ = pieces.encode([text], np.zeros(1, np.uint64))
        assert model.decode(ids.tolist()) == text


def test_segmentations_are_drawn_by_their_probability():
    pieces = Pieces.load(default_model(), evenness=0.3)
    text = "tion"
    known = dict(zip(pieces.ids.tolist(), pieces.log_weight.tolist(), strict=True))
    spelled = {s.decode(): i for i, s in enumerate(pieces.spelled) if i in known}
    want = {}
    unit = " " + text
    for cuts in itertools.product([0, 1], repeat=len(unit) - 1):
        parts, start = [], 0
        for i, cut in enumerate([*cuts, 1], 1):
            if cut:
                parts.append(unit[start:i])
                start = i
        if all(p in spelled for p in parts):
            want[tuple(spelled[p] for p in parts)] = math.exp(sum(known[spelled[p]] for p in parts))
    total = sum(want.values())
    n = 40_000
    ids, at = pieces.encode([text] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in itertools.pairwise(at))
    assert set(drawn) <= set(want)
    for cut, weight in want.items():
        share = weight / total
        assert drawn[cut] / n == pytest.approx(share, abs=5 * math.sqrt(share / n) + 1e-4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert score_texts(empty, F.lit(TRAINING)).count() == 0
    assert sample_pieces(empty, F.col("doc_id"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    assert scan_licences(empty, licence_digests(spark)).count() == 0
    assert score_toxicity(empty, fit_examples(empty, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
