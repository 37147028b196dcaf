"""Mixing sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import join_on, read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int) -> Column:
    """A document's seeded place in its source's sampling order: 63 random bits that any rerun repeats."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 1)


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Gives the sources, by code point and null last, the weights in turn. One row per source, so one task holds it."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, turn % len(weights)))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds `target`: each source's part of the total size by weight, at most `max_epochs` times its own size.

    What a clamped source leaves over is shared by weight among the others until no target is above its limit. Clamping
    in order of limit per weight reaches that fixed point in one pass: the water level after clamping the first i
    sources rises up to the last source that has to be clamped and falls after it, so the level sought is the maximum.
    """
    limit = max_epochs * F.col("source_size")
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(limit, F.max("_level").over(everything) * F.col("weight")))
            .drop("_level"))


def mixing_plan(sized: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """One row per source: `source_size`, `target`, `whole` repetitions of every document, and `last_draw`: documents
    up to this place in the sampling order are taken once more.

    `sized` has source, size and draw. The sampling order is cut where its running size meets the target. The cut is
    looked for among 4096 cells of the order first, then inside one cell, so no task holds a whole source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (water_fill(cyclic_weights(totals, weights), max_epochs)
            .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
            .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = saved(plan, "mixing-sources")

    cell = F.shiftright("draw", 63 - CELL_BITS)
    running = Window.partitionBy("source").orderBy("cell")
    cells = (sized.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("cell_size"))
             .withColumn("cell_start", F.sum("cell_size").over(running) - F.col("cell_size")))
    cut = (join_on(cells, plan.filter("part > 0").select("source", "part"), ["source"])
           .filter((F.col("cell_start") <= F.col("part")) & (F.col("part") < F.col("cell_start") + F.col("cell_size"))))
    cut = saved(cut.select("source", "cell", "cell_start", "part"), "mixing-cut")

    inside = join_on(sized.withColumn("cell", cell), cut, ["source", "cell"])
    draws = inside.groupBy("source", "cell", "cell_start", "part", "draw").agg(F.sum("size").alias("size"))
    middle = F.col("cell_start") + F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    edge = (draws.withColumn("taken", middle < F.col("part"))
            .groupBy("source", "cell")
            .agg(F.max(F.when(F.col("taken"), F.col("draw"))).alias("last"))
            .select("source", F.coalesce("last", F.shiftleft(F.col("cell").cast("long"), 63 - CELL_BITS) - 1)
                    .alias("last_draw")))
    return saved(join_on(plan, edge, ["source"], "left")
                 .select("source", "source_size", "target", "whole",
                         F.coalesce("last_draw", F.lit(-1)).alias("last_draw")), "mixing-plan")


def repetitions() -> Column:
    return F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             draw(F.col("doc_id"), seed).alias("draw")), "mixing-sizes")


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target and taken, in words.

    A null source is a source of its own, and a null or empty text has size 0. Rows with one doc_id are drawn together.
    A source's taken words miss its target by half the words of one draw at most. Other columns are ignored.
    """
    sized = sized_documents(docs, seed)
    plan = mixing_plan(sized, weights, max_epochs)
    return (join_on(sized, plan, ["source"])
            .select("doc_id", "size", "source_size", "target", (F.col("size") * repetitions()).alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as `mixed_sizes` takes it, with its own columns, whatever their names.

    Null and empty texts, which weigh nothing, are repeated like the others of their source, and no row more than
    `max_epochs` times, rounded up.
    """
    plan = mixing_plan(sized_documents(docs, seed), weights, max_epochs)
    rows = docs.select("source", draw(F.col("doc_id"), seed).alias("draw"), F.struct("*").alias("document"))
    return (join_on(rows, plan, ["source"])
            .select("document", F.explode(F.array_repeat(F.lit(1), repetitions())))
            .select("document.*"))


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 5, 2 and 1 in turn."""
    return mixed_sizes(read_table(spark, base_dir, "documents"))
