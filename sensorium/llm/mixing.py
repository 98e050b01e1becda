"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a fixed number of slots.  Golden-ratio points, mapped through the
cumulative target shares, say which source fills each slot, so every stretch of
the mix has the sources in their proportions.  Each source's documents are
shuffled, laid end to end and repeated as often as its target asks, and cut into
as many equal blocks of words as the source has slots; block k goes to the
source's k-th slot.  A source therefore gives its target to the word.

Everything is DataFrame expressions.  Per-source positions come from running
sums over hash ranges, so a source with most of the corpus is still split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.scratch import materialize
from sensorium.llm.words import count_words
from sensorium.operators.ranking import bucketed_running_sums, hash_bucket

GOLDEN = 0.6180339887498949
MAX_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_passes: int = MAX_PASSES) -> DataFrame:
    """``(number, source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes by them.  No target is above ``max_passes`` times
    its source's size; what that leaves over is shared by weight among the rest
    until none is above.  The table has a row per source and is handled whole.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    named = sizes.withColumn("number", F.row_number().over(in_order) - 1).withColumn("weight", weight)
    named = named.withColumn("most", F.col("source_size") * float(max_passes))
    # Sources reach their limit in the order of limit / weight, so one pass finds who does.
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    full = named.withColumn("full", F.col("most") * F.sum("weight").over(after) < left * F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    share = F.col("weight") * rest / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(share, F.col("most")))
    return full.select(F.col("number").cast("int").alias("number"), "source", "source_size", target.cast("double").alias("target"))


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``(slot, number, turn, turns)``: which source fills a slot, and its how-manieth slot that is.

    After the ``slots`` scheduled ones every source with a target gets one
    closing slot, so that the smallest source has a place as well.
    """
    spark = targets.sparkSession
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("at"), F.lit(None).cast("int").alias("number"))
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    chosen = targets.where("target > 0")
    total = F.sum("target").over(Window.partitionBy())
    starts = chosen.select(F.lit(-1).cast("long").alias("slot"), (F.coalesce(F.sum("target").over(upto), F.lit(0.0)) / total).alias("at"), "number")
    # The source of a point is the last one whose share starts at or before it.
    filled = F.last("number", ignorenulls=True).over(Window.orderBy("at", "slot", "number"))
    drawn = points.unionByName(starts).withColumn("number", filled).where("slot >= 0 and number is not null").select("slot", "number")
    closing = chosen.select((F.col("number") + slots).cast("long").alias("slot"), "number")
    own = Window.partitionBy("number")
    return drawn.unionByName(closing).select(
        "slot", "number", (F.row_number().over(own.orderBy("slot")) - 1).cast("long").alias("turn"), F.count("*").over(own).alias("turns")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    slots: int = 1 << 16,
    seed: int = 42,
) -> DataFrame:
    """The mix as pieces of documents, one row per document, pass and slot.

    Columns: ``row`` (a number for each row of ``docs``), ``id``, ``source``,
    ``size``, ``source_size``, ``target``, ``slot``, ``pass``, ``first_word`` and
    ``n_words``.  Reading slots in order, and a slot by pass and ``row``, gives
    the mix.  A document that the mix does not reach has one row with null slot
    and 0 words.  Null text has size 0; a null source is a source of its own;
    repeated rows are documents of their own.  The same rows and seed give the
    same mix.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("place"))
    sized = materialize(sized.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights), "source-targets")
    schedule = materialize(slot_schedule(targets, slots), "slot-schedule")
    turns = schedule.groupBy("number").agg(F.first("turns").alias("turns"))

    named = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = bucketed_running_sums(named, ["number"], ["place", "id", "size", "row"], hash_bucket("place", 10), {"end": F.col("size")})
    whole = F.least(F.round("target").cast("long"), F.col("source_size") * MAX_PASSES)
    placed = placed.join(turns, "number", "left").withColumn("whole", whole).withColumn("start", F.col("end") - F.col("size"))

    passes = F.when((F.col("size") > 0) & (F.col("start") < F.col("whole")), F.sequence(F.lit(0).cast("long"), F.expr("(whole - 1 - start) div source_size")))
    taken = placed.select("*", F.explode_outer(passes).alias("pass"))
    taken = taken.withColumn("from", F.expr("start + pass * source_size")).withColumn("to", F.expr("least(start + pass * source_size + size, whole)"))
    # Block k holds the words w with w * turns div whole = k.
    pieces = taken.select("*", F.explode_outer(F.expr("if(to > from, sequence(from * turns div whole, (to - 1) * turns div whole), null)")).alias("turn"))
    low = F.expr("greatest(from, (turn * whole + turns - 1) div turns)")
    high = F.expr("least(to, ((turn + 1) * whole + turns - 1) div turns)")
    pieces = pieces.withColumn("low", low).withColumn("high", high)
    slotted = pieces.join(schedule.select("number", "turn", "slot"), ["number", "turn"], "left")
    return slotted.select(
        "row", "id", "source", "size", "source_size", "target", "slot", "pass",
        (F.col("low") - F.col("from")).alias("first_word"), F.coalesce(F.col("high") - F.col("low"), F.lit(0)).cast("long").alias("n_words"),
    )
