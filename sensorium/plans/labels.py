"""Jobs over the label file and its relation to the delivered series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.sources import labels as lab
from sensorium.sources import tables
from sensorium.sources.steps import clean_steps


def ingest_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated labels: one trusted 0/1 label per series id."""
    return lab.clean_labels(tables.series_labels(spark, base_dir))


def label_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined label ids with reason ('conflict' or 'invalid') and their row count."""
    return lab.label_rejects(tables.series_labels(spark, base_dir))


def count_positives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive, negative and total trusted labels: the undersampling budget."""
    return lab.count_positives(tables.series_labels(spark, base_dir))


def describe_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the raw label file's columns."""
    raw = lab.validate_label_frame(tables.series_labels(spark, base_dir))
    return lab.describe_columns(raw, ["series_id", "label"])


def labels_without_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trusted labels whose series never arrived in the training steps."""
    clean = ingest_labels(spark, base_dir)
    ids = tables.train_steps(spark, base_dir).select("series_id").distinct()
    return clean.join(ids, "series_id", "left_anti")


def series_without_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training series without a trusted label: ('rejected' label or 'unlabelled'), with steps."""
    steps = clean_steps(tables.train_steps(spark, base_dir), channels=[])
    per_series = steps.groupBy("series_id").agg(F.count(F.lit(1)).cast("bigint").alias("steps"))
    clean = ingest_labels(spark, base_dir).select("series_id")
    any_label = tables.series_labels(spark, base_dir).select("series_id").distinct().withColumn("_seen", F.lit(True))
    return (
        per_series.join(clean, "series_id", "left_anti")
        .join(any_label, "series_id", "left")
        .select(
            "series_id",
            "steps",
            F.when(F.col("_seen"), F.lit("rejected")).otherwise(F.lit("unlabelled")).alias("reason"),
        )
    )
