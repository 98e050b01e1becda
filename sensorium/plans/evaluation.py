"""Per-round evaluation of stored held-out scores of both branches.

Input rows: ``val_scores`` (branch, round, series_id, score) joined by id to
the trusted labels; exact repeats count once, NaN scores are dropped.  One
output row per (branch, round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import metrics as m
from sensorium.operators.early_stopping import best_iteration, staged_curve
from sensorium.operators.features import feature_names, series_features
from sensorium.plans.labels import ingest_labels
from sensorium.plans.series import clean_train
from sensorium.schema import CHANNELS
from sensorium.session import cut_lineage
from sensorium.sources import tables

GROUP = ["branch", "round"]


def held_out_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.scored_rows(tables.val_scores(spark, base_dir), ingest_labels(spark, base_dir))


def _confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return held_out_rows(spark, base_dir).groupBy(*GROUP).agg(*m.confusion_aggs())


def _n(c: str = "n"):
    return F.col(c).cast("bigint").alias("n")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of each round's held-out scores (ties half; NULL for one class)."""
    rows = held_out_rows(spark, base_dir)
    counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(m.exact_auc(rows, GROUP), GROUP).select(*GROUP, _n(), "auc")


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC from a fixed-size score histogram per round (bounded memory)."""
    rows = held_out_rows(spark, base_dir)
    counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(m.histogram_auc(rows, GROUP), GROUP).select(*GROUP, _n(), "auc")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of held-out rows whose thresholded class equals the label."""
    return _confusion(spark, base_dir).select(*GROUP, _n(), m.accuracy_col())


def recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """TP / (TP + FN) of thresholded held-out scores; 0 without positives."""
    return _confusion(spark, base_dir).select(*GROUP, _n(), m.recall_col())


def precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """TP / (TP + FP) of thresholded held-out scores; 0 without predicted positives."""
    return _confusion(spark, base_dir).select(*GROUP, _n(), m.precision_col())


def _smoothed(spark: SparkSession, base_dir: str) -> DataFrame:
    return held_out_rows(spark, base_dir).groupBy(*GROUP).agg(*m.smoothed_aggs())


def smoothed_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-monitor recall: rounded products over the whole group, epsilon 1e-7."""
    return _smoothed(spark, base_dir).select(*GROUP, _n(), m.smoothed_recall_col().alias("recall"))


def smoothed_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-monitor precision: rounded products over the whole group, epsilon 1e-7."""
    return _smoothed(spark, base_dir).select(*GROUP, _n(), m.smoothed_precision_col().alias("precision"))


def smoothed_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-monitor F1 from the smoothed precision and recall."""
    return _smoothed(spark, base_dir).select(*GROUP, _n(), m.smoothed_f1_col().alias("f1"))


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary cross-entropy with scores clipped to [1e-7, 1 - 1e-7]."""
    rows = held_out_rows(spark, base_dir)
    return rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), m.log_loss_agg()).select(*GROUP, _n(), "log_loss")


def focal_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed focal loss (gamma 2, alpha 0.25) with clipped scores."""
    rows = held_out_rows(spark, base_dir)
    return rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), m.focal_loss_agg()).select(*GROUP, _n(), "focal")


def l1_l2_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute and mean squared error of held-out probabilities."""
    rows = held_out_rows(spark, base_dir)
    return rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *m.l1_l2_aggs()).select(*GROUP, _n(), "l1", "l2")


def screen_series_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """(feature, n, auc): how well every statistic of every channel alone separates the labelled training series.

    Values are the filled slots of the extended feature vector over all 40
    channels, compared to 6 decimals.  0.5 says nothing; below it, smaller values
    go with label 1.
    """
    vectors = series_features(clean_train(spark, base_dir), CHANNELS, extended=True)
    names = F.array(*[F.lit(n) for n in feature_names(CHANNELS, extended=True)])
    labelled = vectors.join(ingest_labels(spark, base_dir), "series_id")
    long = labelled.select("label", F.explode(F.arrays_zip(names.alias("feature"), F.col("features").alias("score"))).alias("_f"))
    rows = cut_lineage(long.select("label", "_f.feature", F.round("_f.score", 6).alias("score")))
    counts = rows.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(m.exact_auc(rows, ["feature"]), "feature").select("feature", "n", "auc")


def round_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per branch and round: n, positives, AUC, accuracy, recall and precision."""
    rows = held_out_rows(spark, base_dir)
    conf = rows.groupBy(*GROUP).agg(*m.confusion_aggs())
    return conf.join(m.exact_auc(rows, GROUP), GROUP).select(
        *GROUP,
        _n(),
        F.col("positives").cast("bigint"),
        "auc",
        m.accuracy_col(),
        m.recall_col(),
        m.precision_col(),
    )


def staged_validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation L1, L2 and log loss of the tree branch after each number of trees."""
    return staged_curve(tables.staged_scores(spark, base_dir), ingest_labels(spark, base_dir))


def select_best_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each round's tree count by early stopping on validation L1 and L2, patience 30."""
    return best_iteration(staged_validation_curve(spark, base_dir))
