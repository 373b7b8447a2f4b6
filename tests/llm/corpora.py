"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, single characters, unusual white space and letters."""
    return [None, "", " ", "\n\n", "a", "A", "\tTab\x0bfeed\x0c ", "naïve ÉCOLE 日本語 😀", "▁mark▁", "x" * 5000, "one two", "One  TWO", " wide space"]


def corpus(seed: int = 7, n: int = 60) -> list[str | None]:
    """Texts with exact and near copies, shared passages and shared lines."""
    rng = random.Random(seed)
    passage = " ".join(words(rng, 120))
    footer = "All made-up RIGHTS reserved "
    texts: list[str | None] = odd_texts()
    for i in range(n):
        body = words(rng, rng.randint(3, 400))
        if i % 6 == 1:
            texts.append(texts[-1])
            continue
        if i % 6 == 2:
            base = (texts[-1] or "").split(" ")
            for _ in range(1 + len(base) // 60):
                base[rng.randrange(len(base))] = "edited"
            texts.append(" ".join(base))
            continue
        text = " ".join(body)
        if i % 5 == 0:
            text = f"{text} {passage} {' '.join(words(rng, 9))}"
        if i % 3 == 0:
            text = f"{text}\n{footer if i % 2 else footer.lower()}\n{i}"
        texts.append(text)
    texts.append(passage * 3)
    return texts


def documents(spark: SparkSession, texts: list[str | None], sources: int = 4) -> DataFrame:
    """A documents table with an extra column whose name clashes with results."""
    rows = [(i, t, "en", None if i % sources == 0 else f"s{i % sources}", len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
