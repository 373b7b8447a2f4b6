"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return the columns of documents; the last returns their pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.line_dedup import drop_repeated_lines
from finlake.llm.mixing import mix_sources
from finlake.llm.near_dedup import near_duplicates
from finlake.llm.piece_sampling import default_model, sample_pieces
from finlake.llm.tables import land
from finlake.llm.toxicity import REJECT_FROM, fit_examples, score_toxicity
from finlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    examples = fit_examples(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, examples).where(F.col("score") < REJECT_FROM).select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; texts that
    lose no line stay as they are, null ones among them."""
    kept = drop_repeated_lines(docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    copies = near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix reads it. The one
    at which a source reaches its target is read whole."""
    mixed = mix_sources(docs, in_order=False)
    reads = F.array_compact(F.array("position", "repeat_position"))
    return mixed.select("row", F.explode(reads).alias("at")).orderBy("at").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled pieces of every document, which decode to its text."""
    return sample_pieces(docs, F.col("doc_id"), default_model(), keep=[F.col("doc_id"), F.col("source")]).select("row.*", "pieces", "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result once."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
