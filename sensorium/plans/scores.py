"""Jobs over stored per-round test scores of both branches."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import ensemble as ens
from sensorium.operators import metrics as m
from sensorium.operators import sampling as smp
from sensorium.plans.labels import ingest_labels
from sensorium.session import checkpoint_dir
from sensorium.sources import tables
from sensorium.sources.predictions import read_predictions_csv, save_predictions, write_predictions_csv

log = logging.getLogger(__name__)


def threshold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored test score as a class: 1 above 0.5, else 0; NULL for NaN."""
    return ens.threshold(tables.test_scores(spark, base_dir))


def average_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean test score per branch and series over the rounds with a usable score."""
    return ens.average_rounds(tables.test_scores(spark, base_dir))


def blend_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the tree-branch mean and the network-branch mean per test series."""
    return ens.blend(tables.test_scores(spark, base_dir))


def round_score_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the rounds of a branch disagree on each test series."""
    return ens.round_spread(tables.test_scores(spark, base_dir))


def branch_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class agreement, correlation and mean difference of the two branch means."""
    return ens.agreement(tables.test_scores(spark, base_dir))


def calibrated_test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test scores rescaled from the class shares that rounds train on to those of the trusted labels.

    A round keeps a share ``b`` of the negatives, which raises its odds by
    ``1 / b``; ``calibrated`` takes that back.  NULL for a missing score or one
    outside [0, 1], without both classes, and for an unknown branch.
    """
    positives, negatives = smp.class_counts(ingest_labels(spark, base_dir))
    kept = F.lit(None).cast("double")
    if positives and negatives:
        for branch, cost in ((ens.TREES, smp.TREE_COST), (ens.NETWORK, smp.NETWORK_COST)):
            share = smp.negatives_to_keep(positives, negatives, cost) / negatives
            kept = F.when(F.col("branch") == branch, share).otherwise(kept)
    s = F.col("score")
    calibrated = F.when(s.between(0, 1), F.try_divide(kept * s, kept * s + 1 - s))
    return ens.clean_scores(tables.test_scores(spark, base_dir)).select("branch", "round", "series_id", "score", calibrated.alias("calibrated"))


def blend_weight_auc(val_scores: DataFrame, labels: DataFrame, step: int = 5) -> DataFrame:
    """(tree_pct, auc): held-out AUC of the blend for every share of the tree branch, in percent."""
    means = ens.branch_means(val_scores).dropna().join(labels, "series_id")
    shares = F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))).alias("tree_pct")
    return m.exact_auc(means.select("label", "tree", "network", shares).withColumn("score", ens.weighted("tree_pct")), ["tree_pct"])


def tuned_blend_predictions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test scores blended with the tree share that ranks the held-out series best.

    The AUC of every share is logged.  Among equally good shares the one nearest
    to one half is taken.  Writes ``output`` (Id,Predicted) to ``out_dir`` and
    returns what it wrote, with the share.
    """
    curve = blend_weight_auc(tables.val_scores(spark, base_dir), ingest_labels(spark, base_dir)).orderBy("tree_pct").collect()
    for r in curve:
        log.info("tree share %d%%: held-out AUC %s", r.tree_pct, r.auc)
    ranked = [(-round(r.auc, 9), abs(r.tree_pct - 50), r.tree_pct) for r in curve if r.auc is not None]
    best = min(ranked)[2] if ranked else 50
    means = ens.branch_means(tables.test_scores(spark, base_dir)).withColumn("tree_pct", F.lit(best))
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), "predictions", uuid.uuid4().hex)
    written = save_predictions(means.select("series_id", ens.weighted("tree_pct").alias("score")), os.path.join(out_dir, "output"))
    return written.select("series_id", F.lit(best).alias("tree_pct"), "score")


def suspect_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out series whose mean score looks more like the other class than that class itself does."""
    means = ens.clean_scores(tables.val_scores(spark, base_dir)).groupBy("series_id", "branch").agg(F.avg("score").alias("score"))
    scored = means.where("score is not null").groupBy("series_id").agg(F.avg("score").alias("score"))
    rows = scored.join(ingest_labels(spark, base_dir), "series_id").select("series_id", "label", "score")
    mean = {r.label: r.m for r in rows.groupBy("label").agg(F.avg("score").alias("m")).collect()}
    high = (F.col("label") == 0) & (F.col("score") >= F.lit(mean.get(1)).cast("double"))
    low = (F.col("label") == 1) & (F.col("score") <= F.lit(mean.get(0)).cast("double"))
    return rows.withColumn("suspect", F.coalesce(high | low, F.lit(False)))


PREDICTION_FILES = ("ml-output", "dl-output", "output")


def export_predictions_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tree, network and blended prediction files; return them read back.

    Files go to ``out_dir``, by default a fresh folder under the session's
    shared checkpoint folder.  Returned rows: (file, Id, Predicted).
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), "exports", uuid.uuid4().hex)
    means = ens.branch_means(tables.test_scores(spark, base_dir))
    frames = {
        "ml-output": means.select("series_id", F.col("tree").alias("score")),
        "dl-output": means.select("series_id", F.col("network").alias("score")),
        "output": means.select("series_id", ((F.col("tree") + F.col("network")) / 2).alias("score")),
    }
    parts = []
    for name in PREDICTION_FILES:
        path = write_predictions_csv(frames[name], os.path.join(out_dir, name))
        parts.append(read_predictions_csv(spark, path).select(F.lit(name).alias("file"), "Id", "Predicted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
