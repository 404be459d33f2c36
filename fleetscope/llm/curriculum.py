"""Mixing sources to target weights along a training curriculum.

Every source has a weight schedule over training time. Its integral gives the
source's share of all tokens, and inverting the cumulative demand tells when
each document's turn comes: documents of a source stand in a fixed random
order, and a document whose words begin at position ``c`` of that order is due
at the time when the demand reaches ``c``. Sorting by time gives the order of
training. A source smaller than its demand repeats, up to a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.shared import bases, stored

#: Documents of a source whose order is worked out in one task.
RUN = 2_000
#: Sources up to which their table is broadcast (about 100 bytes each).
FEW_SOURCES = 50_000
_WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text (null: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5,
                   repeats: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source, source_size, docs``. Sources in code point order
    (null last) get ``weights`` in turn and share ``total`` times all words by
    them. A target stops at ``repeats`` times the source's size; the excess is
    shared out by weight among the others. Solved at once: sources are sorted
    by the level at which they fill up, and running sums show how far the
    common level rises.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    listed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     (rank % len(weights) + 1).cast("int")))
    level = F.col("source_size") * repeats / F.col("weight")
    filling = Window.orderBy("level", F.col("source").isNull(), "source")
    every = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    listed = (listed.withColumn("level", level)
              .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(total)))
              .withColumn("full", F.coalesce(F.sum(F.col("source_size") * repeats).over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              # the common level if exactly the sources before this one were full
              .withColumn("common", (F.col("wanted") - F.col("full")) / F.col("open")))
    # the first source that stays below its limit sets the level of all after it
    reached = F.min(F.when(F.col("common") <= F.col("level"), F.struct("level", "common"))).over(every)["common"]
    target = F.least(F.col("source_size") * repeats, F.coalesce(F.col("weight") * reached, F.col("source_size") * repeats))
    return listed.select("source", "source_size", "docs", "weight", target.alias("target"))


def due_time(share: Column, slope: Column) -> Column:
    """When a source's cumulative demand reaches ``share`` (0 to 1) of its target.

    The schedule is linear, ``w(t) = 1 + slope * (2t - 1)`` for t from 0 to 1,
    so the demand ``(1 - slope) t + slope t^2`` is inverted in closed form.
    """
    start = 1 - slope
    return F.when(F.abs(slope) < 1e-9, share).otherwise(
        2 * share / (start + F.sqrt(F.greatest(start * start + 4 * slope * share, F.lit(0.0)))))


def training_order(planned: DataFrame) -> DataFrame:
    """Sort the turns of all sources by time.

    ``planned`` has ``row, source, begin, size, times``. Returns ``row`` and
    ``positions``, the words trained on before each of the row's turns. Turns
    due at the same time follow each other by source. Running sums are taken
    per stretch of time and added up, so no task sees all turns.
    """
    order = ("time", "source", "begin")
    turns = planned.select("row", "source", "begin", "size", F.explode("times").alias("time"))
    turns = stored(turns.repartitionByRange(*order).withColumn("task", F.spark_partition_id()), "mix-order")
    ahead = bases(turns.groupBy("task").agg(F.sum("size").alias("words")), "words")
    inside = Window.partitionBy("task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(F.broadcast(ahead), "task")
    return placed.groupBy("row").agg(F.sort_array(F.collect_list(F.col("base") + F.col("inside"))).alias("positions"))


def training_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, repeats: int = 2,
                  slopes: Sequence[float] = (-0.5, 0.0, 0.5)) -> DataFrame:
    """Decide how often and when each document is trained on.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words to take from its source),
    ``taken`` (its words times its turns), ``times`` (one entry per turn,
    0 to 1, ascending) and ``positions`` (words trained on before each turn;
    sorting turns by it gives the order of training). Null and empty texts have
    size 0 and no turn. Equal rows are ordered among themselves by content, so
    reruns agree. ``slopes`` tilt the schedules of the sources in turn: below 0
    a source comes early.
    """
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64("doc_id", "text", F.lit("order")).alias("draw")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(sizes, weights, total, repeats)
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    targets = stored(targets.withColumn("slope", F.element_at(F.array(*map(F.lit, map(float, slopes))),
                                                              (order % len(slopes) + 1).cast("int")))
                     .withColumn("runs", F.ceil(F.col("docs") / RUN)), "mix-targets")
    if targets.count() <= FEW_SOURCES:
        targets = F.broadcast(targets)
    same = F.expr("a.source <=> b.source")
    # runs of a source in the order of the draw: the upper 32 bits, scaled to the number of runs
    run = F.expr("(shiftright(a.draw, 32) + 2147483648) * b.runs div 4294967296")
    placed = rows.alias("a").join(targets.alias("b"), same).select("a.*", "source_size", "target", "slope", run.alias("run"))
    # sums per run, then their running sum: no task sees a whole source
    sums = placed.groupBy("source", "run").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col("source").alias("s"), F.col("run").alias("r"),
                        F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("base"))
    inside = (Window.partitionBy("source", "run").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    begun = placed.withColumn("begin", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    begun = begun.join(bases, F.expr("source <=> s and run = r")).withColumn("begin", F.col("begin") + F.col("base"))
    # a turn is taken if more than half of the document lies before the target
    turns = F.filter(F.array(*[F.col("begin") + F.col("source_size") * k for k in range(repeats)]),
                     lambda c: (F.col("size") > 0) & (c + F.col("size") / 2 <= F.col("target")))
    times = F.transform(turns, lambda c: due_time(c / F.col("target"), F.col("slope")))
    planned = stored(begun.select("doc_id", "source", "size", "source_size", "target", "begin", times.alias("times"),
                                  F.monotonically_increasing_id().alias("row")), "mix-times")
    return planned.join(training_order(planned), "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"), "times",
        F.coalesce("positions", F.array().cast("array<long>")).alias("positions"))
