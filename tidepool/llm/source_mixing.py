"""Mixing documents of several sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue.  A document's virtual finish time is the
number of words its source has sent up to and including it, divided by the source's target.
All queues reach 1 when the budget, the sum of the targets, is spent; sorting by finish time
interleaves the sources in proportion to their targets all along the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import count_words, table

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Slices of a queue: a source with a third of 10^10 documents has under a million in each.
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = 1.0) -> DataFrame:
    """Words to take from each source, of ``sizes`` (source, source_size).

    Sources in code point order, null last, get the weights in turn.  The budget is a share of
    all words, split by weight.  No target exceeds MOST_REPEATS times its source; what is over
    goes to the others by weight.  The sources that reach their bound are those with the lowest
    bound for their weight, so one sort finds them.  Holds one row for each source in a task.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("full_at", "number").rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    numbered = (sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
                .withColumn("weight", weight)
                .withColumn("bound", F.col("source_size") * float(MOST_REPEATS))
                .withColumn("full_at", F.col("bound") / F.col("weight"))
                .withColumn("left", budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
                .withColumn("level", F.col("left") / F.sum("weight").over(onward)))
    # Sources fill up in this order; the first that does not sets the level for the rest.
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "number", "level"))).over(everything)["level"]
    return (numbered.withColumn("target", F.least("bound", F.coalesce(level * F.col("weight"), F.col("bound"))))
            .select("source", "number", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, source_col: str = "source", seed: int = 42,
                weights: tuple[int, ...] = WEIGHTS, budget: float = 1.0) -> DataFrame:
    """Decide how often the mix takes each row of ``docs``.

    Returns ``row`` (the whole input row), ``size``, ``source_size``, ``target``, ``copies`` (0 to
    3) and ``finish``, the virtual finish time of the first copy.  Copy k finishes k queue lengths
    later.  A copy is taken when over half of it fits the target, so a source misses its target by
    half a document at most.  Rows of size 0 take no budget.  The order depends on the rows'
    contents only, so reruns agree; equal rows are interchangeable.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size.cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), *docs.columns).alias("turn"))
    rows = rows.withColumn("slice", F.shiftrightunsigned("turn", 64 - SLICE_BITS))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.struct("source", "slice").alias("place"), "start", "source_size", "target"))
    queue = Window.partitionBy("place").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    queued = (rows.select("row", "size", "turn", F.struct("source", "slice").alias("place"))
              .withColumn("sent", F.sum("size").over(queue)).join(starts, "place"))
    end = F.col("start") + F.col("sent")
    fits = F.floor((F.col("target") - end + F.col("size") / 2) / F.nullif("source_size", F.lit(0))) + 1
    return queued.select(
        "row", "size", "source_size", "target",
        F.greatest(F.lit(0), F.least(F.lit(MOST_REPEATS), F.coalesce(fits, F.lit(0)))).cast("int").alias("copies"),
        F.try_divide(end, F.col("target")).alias("finish"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: every taken copy as a row with the columns of ``docs``, by finish time."""
    mix = mix_sources(docs, count_words(F.col(text_col)), **options).where("copies > 0")
    copies = mix.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    later = F.coalesce(F.col("copy") * F.try_divide("source_size", "target"), F.lit(0.0))
    return copies.orderBy(F.col("finish") + later).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mix = mix_sources(docs, F.col("size"))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
