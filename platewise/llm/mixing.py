"""Mixing sources to target weights under a cap on repetition.

The mix has a budget of words that the sources share by weight. A source may be repeated a few
times at most, so a small source with a large weight is clamped at its cap and the others share
what it cannot fill, again by weight, until no source is above its cap. Documents are then
taken whole as often as the source's rate says, and a seeded part of them once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.storage import stored
from platewise.llm.words import WORD_PATTERN
from platewise.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
# A source's documents fall into 2 ** CELL_BITS cells of its seeded order.
CELL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def draw(key: Column, seed: int) -> Column:
    """A seeded number from 0 to 2 ** 63 - 1 that fixes a record's place in the draw."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key.cast("string")), 1)


def fill_targets(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): the capped share of each source.

    Clamping sources and sharing out the excess again and again ends at one water level: each
    target is the smaller of the cap and level x weight. Sorted by cap / weight, the sources
    clamped are a first part of the list, and the level is the largest value of
    (budget - caps before) / (weights not before). The list has one row per source, so one
    task can sort it.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    order = [F.col("ratio"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources
            .withColumn("cap", cap)
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(whole) * F.lit(share)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
            .drop("cap", "ratio", "level"))


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: source, source_size, target, ``times`` and ``last_draw``.

    ``sized`` has the columns doc_id, source and size. Each document of a source is taken
    ``times`` times, and once more if its draw is at most ``last_draw`` (null: never). Sources
    in code point order, null last, have the ``weights`` in turn.

    The words left after whole repetitions are taken in the order of the draws. The sizes of
    the order's cells say in which cell they run out; only that cell's documents are sorted.
    The source ends within half a document of its target.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = fill_targets(totals.withColumn("weight", F.get(turn, place % len(weights))), share, max_epochs)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    sources = stored(sources.withColumn("times", F.floor(rate).cast("int"))
                     .withColumn("rest", F.col("target") - F.col("times") * F.col("source_size")), "mix-targets")

    drawn = sized.withColumn("draw", draw(F.col("doc_id"), seed)) \
                 .withColumn("cell", F.shiftright("draw", 63 - CELL_BITS))
    cells = drawn.groupBy("source", "cell").agg(F.sum("size").alias("n"))
    up_to = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(up_to), F.lit(0)))
    edge = (cells.join(sources, same(cells, sources))
            .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("n")))
            .select(cells["source"], "cell", (F.col("rest") - F.col("before")).alias("room")))
    edge = stored(edge, "mix-edges")
    in_edge = drawn.join(edge, same(drawn, edge) & (drawn["cell"] == edge["cell"])) \
                   .select(drawn["source"], drawn["cell"], "draw", "size", "room")
    running = Window.partitionBy("source", "cell").orderBy("draw", "size") \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = (in_edge.withColumn("middle", F.sum("size").over(running) - F.col("size") / 2)
             .groupBy("source", "cell")
             .agg(F.max(F.when(F.col("middle") <= F.col("room"), F.col("draw"))).alias("last")))
    # With no document taken in the edge cell, the draws of all cells before it still count.
    ends = taken.select("source", F.coalesce("last", F.shiftleft("cell", 63 - CELL_BITS) - 1).alias("last_draw"))
    return stored(sources.join(ends, same(sources, ends), "left")
                  .select(sources["source"], "source_size", "target", "times", "last_draw"), "mix-plan")


def copies(seed: int = SEED) -> Column:
    """How often the mix takes a document, from the columns of its source's plan."""
    extra = F.coalesce(draw(F.col("doc_id"), seed) <= F.col("last_draw"), F.lit(False))
    return F.col("times") + extra.cast("int")


def size_documents(docs: DataFrame) -> DataFrame:
    """The id, source and number of words of each document."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: each document of ``docs`` as many times as the mix takes it.

    All columns of ``docs`` are kept. The plan has one row per source and is joined to the
    documents in place where it is small, so texts are not shuffled. Null sources are one
    source; a source without words has nothing to take. Rows that share an id are drawn
    together.
    """
    plan = plan_mix(size_documents(docs), weights, share, max_epochs, seed)
    rows = docs.select("doc_id", "source", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["source"]))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies(seed))))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, by source weights.

    Returns doc_id, source, size, source_size, target (of the source), copies and taken, the
    words taken with repeats. Texts that are null have size 0.
    """
    sized = size_documents(read_table(spark, root, "documents"))
    plan = plan_mix(sized)
    return (sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
            .withColumn("copies", copies())
            .select("doc_id", sized["source"], "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
