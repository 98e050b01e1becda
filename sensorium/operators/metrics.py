"""Evaluation metrics of (label, score) rows per group.

All metrics except AUC are sums over a group, so they share one hash
aggregation with map-side partial aggregation.  Thresholding is ``score > 0.5``
(exactly 0.5 is class 0, as with round-half-to-even).  Losses clip the score
to ``[1e-7, 1 - 1e-7]`` so that a certain wrong answer stays finite and no
row is silently dropped by ``ln(0) = NULL``.

Exact AUC (ties count half) needs, for each positive, the number of negatives
with a lower score: a running sum in score order.  Scores are first reduced to
one row per distinct score, then ``range_running_sums`` spreads each group
over tasks by range partitioning, so a round of any size is never one task.
The approximate AUC instead keeps a fixed-size histogram per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.columns import clip, is_missing, threshold_class
from sensorium.operators.ranking import range_running_sums

EPS = 1e-7


def _y() -> Column:
    return F.col("label").cast("double")


def _p() -> Column:
    return F.col("score")


def scored_rows(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Held-out rows: repeats once, NaN scores dropped, joined to trusted labels."""
    s = scores.select("branch", "round", "series_id", "score").distinct().filter(~is_missing("score"))
    return s.join(labels.select("series_id", "label"), "series_id")


def confusion_aggs() -> list[Column]:
    y, cls = F.col("label"), threshold_class("score")
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum((y == 1).cast("long")).alias("positives"),
        F.sum(((cls == 1) & (y == 1)).cast("long")).alias("tp"),
        F.sum(((cls == 1) & (y == 0)).cast("long")).alias("fp"),
        F.sum(((cls == 0) & (y == 1)).cast("long")).alias("fn"),
        F.sum((cls == y).cast("long")).alias("correct"),
    ]


def _ratio(num: str, den: Column) -> Column:
    return F.when(den > 0, F.col(num) / den).otherwise(F.lit(0.0))


def accuracy_col() -> Column:
    return (F.col("correct") / F.col("n")).alias("accuracy")


def recall_col() -> Column:
    return _ratio("tp", F.col("tp") + F.col("fn")).alias("recall")


def precision_col() -> Column:
    return _ratio("tp", F.col("tp") + F.col("fp")).alias("precision")


def _r(c: Column) -> Column:
    """Clip to [0, 1], then round half to even."""
    return F.bround(clip(c, 0.0, 1.0), 0)


def smoothed_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(_r(_y() * _p())).alias("_tp"),
        F.sum(_r(_y())).alias("_pos"),
        F.sum(_r(_p())).alias("_pp"),
    ]


def smoothed_precision_col() -> Column:
    return F.col("_tp") / (F.col("_pp") + F.lit(EPS))


def smoothed_recall_col() -> Column:
    return F.col("_tp") / (F.col("_pos") + F.lit(EPS))


def smoothed_f1_col() -> Column:
    p, r = smoothed_precision_col(), smoothed_recall_col()
    return F.lit(2.0) * p * r / (p + r + F.lit(EPS))


def log_loss_agg() -> Column:
    p = clip(_p(), EPS, 1 - EPS)
    return (-F.avg(_y() * F.log(p) + (F.lit(1.0) - _y()) * F.log(F.lit(1.0) - p))).alias("log_loss")


def focal_loss_agg(gamma: float = 2.0, alpha: float = 0.25) -> Column:
    p = clip(_p(), EPS, 1 - EPS)
    pos = F.lit(alpha) * F.pow(F.lit(1.0) - p, gamma) * F.log(p)
    neg = F.lit(1 - alpha) * F.pow(p, gamma) * F.log(F.lit(1.0) - p)
    return (-F.sum(F.when(F.col("label") == 1, pos).otherwise(F.lit(0.0)))
            - F.sum(F.when(F.col("label") == 0, neg).otherwise(F.lit(0.0)))).alias("focal")


def l1_l2_aggs() -> list[Column]:
    d = _p() - _y()
    return [F.avg(F.abs(d)).alias("l1"), F.avg(d * d).alias("l2")]


def exact_auc(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., auc): share of (positive, negative) pairs ranked right, ties half; NULL for one class."""
    group_cols = list(group_cols)
    per_score = rows.groupBy(*group_cols, "score").agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"),
        F.sum((F.col("label") == 0).cast("long")).alias("neg"),
    )
    cum = range_running_sums(per_score, group_cols, ["score"], weights={"cum_neg": F.col("neg")})
    wins = F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)
    return cum.groupBy(*group_cols).agg(
        F.sum(wins).alias("_w"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    ).select(
        *group_cols,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def histogram_auc(rows: DataFrame, group_cols: Sequence[str], edges: int = 511) -> DataFrame:
    """(group..., auc) from a per-group histogram whose edges are quantiles of the positive scores.

    Every edge value is a bin of its own.  Pairs in different bins are ordered
    exactly and pairs sharing a bin count half; as at most about ``1 / edges`` of
    the positives lie between two edges, the error is about half of that at
    most, however closely the scores crowd together.
    """
    group_cols = list(group_cols)
    parts = [i / (edges - 1) for i in range(edges)]
    cuts = rows.filter(F.col("label") == 1).groupBy(*group_cols).agg(F.percentile_approx("score", parts, 10000).alias("_cuts"))
    # Halving steps find how many edges lie below a score; get() is NULL beyond the last one.
    halves = F.array(*[F.lit(1 << k) for k in reversed(range(edges.bit_length()))])
    below = F.aggregate(halves, F.lit(0), lambda i, s: F.when(F.get("_cuts", i + s - 1) < F.col("score"), i + s).otherwise(i))
    placed = rows.join(cuts, group_cols, "left").withColumn("_i", below)
    b = 2 * F.col("_i") + F.when(F.get("_cuts", F.col("_i")) == F.col("score"), 1).otherwise(0)
    hist = placed.groupBy(*group_cols, b.alias("bin")).agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"),
        F.sum((F.col("label") == 0).cast("long")).alias("neg"),
    )
    # At most two bins per edge: the histogram is the bounded summary.
    w = Window.partitionBy(*group_cols).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    wins = hist.select(*group_cols, "pos", "neg", (F.col("pos") * (below + F.col("neg") / 2.0)).alias("w"))
    return wins.groupBy(*group_cols).agg(
        F.sum("w").alias("_w"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    ).select(
        *group_cols,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )
