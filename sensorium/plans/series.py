"""Jobs over the step tables: cleaning and per-series statistics.

Each job takes ``(spark, base_dir)``, where ``base_dir`` is a dataset folder
holding one Parquet table per name, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.columns import fill_non_finite as fill_col
from sensorium.operators import features as feat
from sensorium.schema import CHANNELS, TREE_CHANNELS
from sensorium.sources import tables
from sensorium.sources.steps import both_collections, clean_steps


def _clean(raw: DataFrame, channels: list[str] | None = None, keep_loaded_at: bool = False) -> DataFrame:
    return clean_steps(raw, channels, keep_loaded_at, rows=raw.count())  # the count comes from the file footers


def clean_train(spark: SparkSession, base_dir: str, channels: list[str] | None = None) -> DataFrame:
    return _clean(tables.train_steps(spark, base_dir), channels)


def clean_test(spark: SparkSession, base_dir: str, channels: list[str] | None = None) -> DataFrame:
    return _clean(tables.test_steps(spark, base_dir), channels)


def clean_both(spark: SparkSession, base_dir: str, channels: list[str] | None = None) -> DataFrame:
    return both_collections(clean_train(spark, base_dir, channels), clean_test(spark, base_dir, channels))


def dedupe_train_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid reading per (series_id, t): the latest delivery, NaN as NULL."""
    return _clean(tables.train_steps(spark, base_dir), keep_loaded_at=True)


def fill_non_finite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean training steps with missing -> 0 and infinities clamped to the largest double."""
    clean = clean_train(spark, base_dir)
    return clean.select("series_id", "t", *[fill_col(c).alias(c) for c in CHANNELS])


def series_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent reading per training series and channel."""
    return feat.series_mode(clean_train(spark, base_dir), CHANNELS)


def _stat(spark: SparkSession, base_dir: str, stat: str, name: str = "value") -> DataFrame:
    long = feat.series_stat(clean_train(spark, base_dir), stat, CHANNELS)
    return long.withColumnRenamed("value", name) if name != "value" else long


def series_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population variance per training series and channel."""
    return _stat(spark, base_dir, "variance")


def series_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading at the first step of each training series, even when missing."""
    return _stat(spark, base_dir, "first")


def series_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading at the last step of each training series, even when missing."""
    return _stat(spark, base_dir, "last")


def series_nonzero_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the non-zero readings per training series and channel."""
    return _stat(spark, base_dir, "nonzero_mean")


def series_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest reading per training series and channel."""
    return _stat(spark, base_dir, "max")


def series_missing_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of missing readings per training series and channel."""
    return _stat(spark, base_dir, "missing", name="missing")


def series_nonzero_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of the non-zero readings per training series and channel."""
    return feat.series_nonzero_median(clean_train(spark, base_dir), CHANNELS)


def series_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of steps of every series of both collections."""
    return feat.series_length(clean_both(spark, base_dir)).withColumn("length", F.col("length").cast("bigint"))


def series_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 149-value summary vector of every series of both collections."""
    return feat.series_features(clean_both(spark, base_dir, TREE_CHANNELS), TREE_CHANNELS)


def extended_series_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 149 values plus non-zero mean, non-zero median, maximum and missing count blocks."""
    return feat.series_features(clean_both(spark, base_dir, TREE_CHANNELS), TREE_CHANNELS, extended=True)
