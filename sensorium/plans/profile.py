"""Data-quality and sizing reports over the step tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import correlation
from sensorium.operators import profile as prof
from sensorium.operators.features import series_length
from sensorium.plans.series import clean_both, clean_test, clean_train
from sensorium.schema import CHANNELS
from sensorium.sources import tables


def step_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training series: delivered rows, copies, corrections, t range, gaps and late rows."""
    return prof.step_integrity(tables.train_steps(spark, base_dir))


def length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series count per (collection, length) with the shaping action each needs."""
    return prof.length_distribution(series_length(clean_both(spark, base_dir, channels=[])))


def channel_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collection and channel: missing, zero and infinite readings, all-missing series."""
    return prof.channel_missing_profile(clean_both(spark, base_dir), CHANNELS)


def channel_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct readings of channel c0 over the clean test steps, with counts."""
    clean = clean_test(spark, base_dir, channels=["c0"])
    total = clean.count()
    return prof.distinct_values(clean, "c0", total)


def approx_channel_distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct readings per collection and channel (HyperLogLog++, 1% rsd)."""
    return prof.approx_distinct_per_channel(clean_both(spark, base_dir), CHANNELS)


def approx_nonzero_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate non-zero median per training series and channel, bounded memory per group."""
    return prof.approx_nonzero_median(clean_train(spark, base_dir), CHANNELS)


def channel_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: missing shares, quantiles and the population stability index of test against training readings."""
    return prof.drift_report(clean_train(spark, base_dir), clean_test(spark, base_dir), CHANNELS)


def channel_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every two channels over the clean training steps, to find channels that repeat another."""
    return correlation.channel_correlations(clean_train(spark, base_dir), CHANNELS)
