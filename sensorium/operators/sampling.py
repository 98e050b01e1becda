"""Reproducible training rounds: shuffles, undersampling, splits, weights and batches.

A round is a column, so all rounds are one plan.  Random choices are orders by
a seeded 64-bit hash of ``(seed, purpose, round, series_id)``; each purpose
(shuffle, undersample, split, batch) draws independently, and the draw does
not depend on partitioning or row order.

Exact-size draws ("keep exactly K", "hold out exactly ceil(0.2 n)") take the
ids with the smallest hashes.  A histogram of the hashes' leading bits tells in
which bin the last drawn id of each round lies; only that bin is ranked, and one
filter then draws.  Shuffles and batches need a rank for every id.  They get it
from ``bucketed_running_sums``, whose buckets are leading bits too, so no window
ever holds a whole round.

Sizes are computed exactly with rational arithmetic from the decimal
parameters: ``K = min(N, max(0, ceil(P / cost) - 1))`` negatives for ``P``
positives and ``N`` negatives, ``ceil(share * n)`` validation rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.keys import seeded_key
from sensorium.operators.ranking import bucketed_running_sums, hash_bucket
from sensorium.session import cut_lineage

DEFAULT_SEED = 42
TREE_ROUNDS, TREE_COST = 6, 0.8
NETWORK_ROUNDS, NETWORK_COST = 10, 0.85
VAL_SHARE = 0.2
BATCH_SIZE = 128


def _exact(x: float | str | Fraction) -> Fraction:
    return x if isinstance(x, Fraction) else Fraction(str(x))


def negatives_to_keep(positives: int, negatives: int, cost: float | str) -> int:
    """``min(N, max(0, ceil(P / cost) - 1))``, computed exactly."""
    budget = Fraction(positives) / _exact(cost)
    return min(negatives, max(0, math.ceil(budget) - 1))


def validation_size(n: int, share: float | str = VAL_SHARE) -> int:
    return math.ceil(_exact(share) * n)


def class_counts(labels: DataFrame) -> tuple[int, int]:
    """(positives, negatives) of a (series_id, label) table, as driver-side integers."""
    row = labels.agg(
        F.coalesce(F.sum((F.col("label") == 1).cast("long")), F.lit(0)).alias("p"),
        F.coalesce(F.sum((F.col("label") == 0).cast("long")), F.lit(0)).alias("n"),
    ).first()
    return int(row["p"]), int(row["n"])


def expand_rounds(labels: DataFrame, rounds: int) -> DataFrame:
    """(round, series_id, label): one copy of the labels per round."""
    return labels.select(
        F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"), "series_id", "label"
    )


def rank_in_round(df: DataFrame, seed: int, purpose: str, name: str = "rank", bits: int = 20, by: tuple[str, ...] = ("round",)) -> DataFrame:
    """Add a 1-based random rank within each round, or each group ``by`` (exact, no whole-round window)."""
    keyed = df.withColumn("_key", seeded_key(seed, purpose, F.col("round"), F.col("series_id")))
    ranked = bucketed_running_sums(
        keyed, list(by), ["_key", "series_id"], hash_bucket("_key", bits), weights={name: F.lit(1).cast("long")}
    )
    return ranked.drop("_key")


def _last_drawn(keyed: DataFrame, size: int, bits: int) -> dict[int, tuple[int, int]]:
    """Per round, ``(_key, series_id)`` of the last of the ``size`` ids with the smallest keys."""
    binned = keyed.withColumn("_bin", hash_bucket("_key", bits))
    bins = binned.groupBy("round", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("round").orderBy("_bin"))
    open_bins = bins.withColumn("_before", upto - F.col("_n")).filter(F.col("_before") < size)
    last_bin = open_bins.groupBy("round").agg(F.max_by(F.struct("_bin", F.least(F.col("_n"), size - F.col("_before")).alias("_take")), "_bin").alias("_last"))
    # One row per round.
    inside = binned.join(F.broadcast(last_bin.select("round", "_last.*")), ["round", "_bin"])
    rank = F.row_number().over(Window.partitionBy("round").orderBy("_key", "series_id"))
    last = inside.withColumn("_rank", rank).filter(F.col("_rank") == F.col("_take"))
    return {r["round"]: (r["_key"], r["series_id"]) for r in last.select("round", "_key", "series_id").collect()}


def mark_drawn(rows: DataFrame, size: int, seed: int, purpose: str, name: str = "drawn", bits: int = 16) -> DataFrame:
    """Add ``name``: true for exactly ``size`` random rows of each round, or for all where a round has fewer."""
    key = seeded_key(seed, purpose, F.col("round"), F.col("series_id"))
    last = _last_drawn(rows.select("round", "series_id", key.alias("_key")), size, bits)
    if not last:
        return rows.withColumn(name, F.lit(False))
    kind, ends = rows.schema["series_id"].dataType, F
    for rnd, (last_key, last_id) in last.items():
        end = F.struct(F.lit(last_key).cast("long").alias("key"), F.lit(last_id).cast(kind).alias("id"))
        ends = ends.when(F.col("round") == rnd, end)
    within = (key < ends["key"]) | ((key == ends["key"]) & (F.col("series_id") <= ends["id"]))
    return rows.withColumn(name, F.coalesce(within, F.lit(False)))


def shuffle_rounds(labels: DataFrame, rounds: int = TREE_ROUNDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """(round, series_id, label, position): a seeded permutation 1..n per round."""
    ranked = rank_in_round(expand_rounds(labels, rounds), seed, "shuffle", "position")
    return ranked.select(F.col("round").cast("int"), "series_id", "label", F.col("position").cast("bigint"))


def undersample(
    labels: DataFrame, rounds: int = TREE_ROUNDS, cost: float = TREE_COST, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(round, series_id, label): every positive and exactly K random negatives per round."""
    return _undersampled(labels, negatives_to_keep(*class_counts(labels), cost), rounds, seed)


def _undersampled(labels: DataFrame, k: int, rounds: int, seed: int) -> DataFrame:
    expanded = expand_rounds(labels, rounds)
    positives = expanded.filter(F.col("label") == 1)
    negatives = mark_drawn(expanded.filter(F.col("label") == 0), k, seed, "undersample")
    kept = negatives.filter("drawn").drop("drawn")
    return positives.unionByName(kept).select(F.col("round").cast("int"), "series_id", "label")


def train_val_split(
    labels: DataFrame, rounds: int = TREE_ROUNDS, share: float = VAL_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(round, series_id, label, is_val) over all labels: ceil(share * n) held out per round."""
    p, n = class_counts(labels)
    out = mark_drawn(expand_rounds(labels, rounds), validation_size(p + n, share), seed, "split", "is_val")
    return out.select(F.col("round").cast("int"), "series_id", "label", "is_val")


def round_members(
    labels: DataFrame,
    rounds: int = TREE_ROUNDS,
    cost: float = TREE_COST,
    seed: int = DEFAULT_SEED,
    share: float = VAL_SHARE,
) -> DataFrame:
    """Undersample each round, then hold out exactly ceil(share * kept) of the kept ids."""
    labels = cut_lineage(labels)  # each draw reads them again
    p, n = class_counts(labels)
    k = negatives_to_keep(p, n, cost)
    kept = _undersampled(labels, k, rounds, seed)
    out = mark_drawn(kept, validation_size(p + k, share), seed, "split", "is_val")
    return out.select(F.col("round").cast("int"), "series_id", "label", "is_val")


def class_weights(members: DataFrame) -> DataFrame:
    """(round, label, rows, weight): balanced weights n_train / (classes * rows) of training rows."""
    per = (
        members.filter(~F.col("is_val"))
        .groupBy("round", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # At most two rows per round here, so a per-round window is tiny.
    w = Window.partitionBy("round")
    return per.select(
        F.col("round").cast("int"),
        F.col("label").cast("int"),
        F.col("rows").cast("bigint"),
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).cast("double").alias("weight"),
    )


def number_batches(rows: DataFrame, seed: int = DEFAULT_SEED, size: int = BATCH_SIZE, by: tuple[str, ...] = ("round",)) -> DataFrame:
    """Add ``batch``: the rows of each group ``by`` in seeded random order, cut into batches of ``size`` from 0."""
    ranked = rank_in_round(rows, seed, "batch", by=by)
    return ranked.withColumn("batch", F.floor((F.col("rank") - 1) / size).cast("int")).drop("rank")


def assign_batches(members: DataFrame, seed: int = DEFAULT_SEED, size: int = BATCH_SIZE) -> DataFrame:
    """(round, series_id, batch): training rows in seeded random order, cut into batches of ``size``."""
    train = members.filter(~F.col("is_val")).select("round", "series_id")
    return number_batches(train, seed, size).select(F.col("round").cast("int"), "series_id", "batch")
