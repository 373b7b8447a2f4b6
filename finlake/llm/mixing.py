"""Mixing sources to target weights along a curriculum.

Each source has a target number of words. Its documents are laid end to end in
a pseudo-random order, the target marks how far along that line the mix reads
(past the end it starts over), and a time-varying weight schedule turns the
place of each document in the line into its position in training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.tables import land, word_count
from finlake.sources.tables import read_table

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# How much a source of each weight leads or trails: its share of the mix falls
# linearly from 1 + lead at the start of training to 1 - lead at the end.
LEADS = (0.5, 0.0, -0.5)
# Parts into which each source's line of documents is cut for running totals.
PARTS = 4096


def mix_sources(
    documents: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    keep: Sequence[str] | None = None,
    weights: Sequence[float] = WEIGHTS,
    leads: Sequence[float] = LEADS,
    share: float = 1.5,
    most_repeats: float = 2.0,
    in_order: bool = True,
) -> DataFrame:
    """Plan how much of every document a training mix takes, and when.

    One row per input row, sorted by training position unless ``in_order`` is
    false (documents that are not taken come last):

    * ``row``: struct of the columns named in ``keep`` (all by default), which
      therefore cannot clash with the columns added here;
    * ``size``: words of the text (null or blank: 0) and ``source_size`` of its source;
    * ``target``: words the source contributes. The sources share ``share``
      times all words by weight; none exceeds ``most_repeats`` (2 at most)
      times its size, and what it would have had beyond goes to the others;
    * ``taken``: words taken from this document. Every document of a source is
      read equally often, but for one that the target cuts;
    * ``position``, ``repeat_position``: when, from 0 to 1, its first and second
      reading start; null where there is none.

    Sources are ordered by code point, a null source is a source of its own and
    comes last. Equal rows are interchangeable, so reruns give the same result.
    A source may hold any share of the rows: its line is cut into ``PARTS``
    parts, so only totals per part meet in one task.
    """
    if not 0 < most_repeats <= 2:
        raise ValueError("most_repeats must lie above 0 and not above 2")
    keep = documents.columns if keep is None else keep
    order = F.xxhash64(F.col(doc_id), F.col(source), F.lit("mix"))
    rows = land(
        documents.select(
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
            F.col(doc_id).alias("id"),
            F.concat(F.when(F.col(source).isNull(), "1").otherwise("0"), F.coalesce(F.col(source).cast("string"), F.lit(""))).alias("line"),
            word_count(F.col(text)).alias("size"),
            order.alias("place"),
            F.pmod(F.shiftrightunsigned(order, 40), F.lit(PARTS)).cast("int").alias("part"),
        ),
        "mix",
    )
    parts = rows.groupBy("line", "part").agg(F.sum("size").alias("part_size"))
    along = Window.partitionBy("line").orderBy("part")
    parts = parts.withColumn("before_part", F.sum("part_size").over(along) - F.col("part_size")).drop("part_size")
    targets = source_targets(rows.groupBy("line").agg(F.sum("size").alias("source_size")), weights, leads, share, most_repeats)

    within = Window.partitionBy("line", "part").orderBy("place", "id", "size")
    start = F.col("before_part") + F.sum("size").over(within) - F.col("size")
    goal, size, whole = F.round("target").cast("long"), F.col("size"), F.col("source_size")

    def reading(offset: Column) -> Column:
        return F.greatest(F.lit(0), F.least(goal - offset, size))

    first, second = F.col("start"), F.col("start") + whole
    plan = (
        rows.join(parts, ["line", "part"])
        .withColumn("start", start)
        .join(targets, "line")
        .select(
            "row", "size", "source_size", "target",
            (reading(first) + reading(second)).alias("taken"),
            F.when(reading(first) > 0, _time_of(first / goal, F.col("lead"))).alias("position"),
            F.when(reading(second) > 0, _time_of(second / goal, F.col("lead"))).alias("repeat_position"),
            "place",
        )
    )
    if in_order:
        # The place tells apart the many documents that have no position.
        plan = plan.orderBy(F.col("position").asc_nulls_last(), "place")
    return plan.drop("place")


def source_targets(sizes: DataFrame, weights: Sequence[float], leads: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` and ``lead`` to a table of one row per source.

    With the sources in rising order of cap / weight, filling stops at one level:
    the largest of what each source could have if all before it were full.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("line")) - 1, F.lit(len(weights)))
    sizes = sizes.select(
        "line", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1).alias("weight"),
        F.element_at(F.array(*[F.lit(float(x)) for x in leads]), F.pmod(turn, F.lit(len(leads))).cast("int") + 1).alias("lead"),
        (F.col("source_size") * most_repeats).alias("cap"),
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "line")
    everywhere = Window.partitionBy()
    budget = share * F.sum("source_size").over(everywhere)
    left = budget - (F.sum("cap").over(filling) - F.col("cap"))
    weight_left = F.sum("weight").over(everywhere) - F.sum("weight").over(filling) + F.col("weight")
    return (
        sizes.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everywhere))
        .select("line", "source_size", "lead", F.least(F.col("cap"), F.col("weight") * F.col("level")).alias("target"))
    )


def _time_of(demand: Column, lead: Column) -> Column:
    """The time by which a source has given this share of its words.

    Its share of the mix at time t is 1 + lead (1 - 2t); integrated, that is a
    demand of (1 + lead) t - lead t², solved here for t.
    """
    rise = 1 + lead
    solved = (rise - F.sqrt(F.greatest(F.lit(0.0), rise * rise - 4 * lead * demand))) / (2 * F.when(lead != 0, lead))
    return F.coalesce(F.abs(solved), demand)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mixing plan of every document: sizes, target and words taken."""
    return mix_sources(read_table(spark, tables, "documents"), keep=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", "taken", "position", "repeat_position"
    )
