"""Jobs that draw the training rounds from the trusted labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import sampling as smp
from sensorium.plans.labels import ingest_labels


def shuffle_rounds(spark: SparkSession, base_dir: str, rounds: int = smp.TREE_ROUNDS, seed: int = smp.DEFAULT_SEED) -> DataFrame:
    """A seeded random order (position 1..n) of the trusted labels for each round."""
    return smp.shuffle_rounds(ingest_labels(spark, base_dir), rounds, seed)


def undersample_negatives(
    spark: SparkSession,
    base_dir: str,
    rounds: int = smp.TREE_ROUNDS,
    cost: float = smp.TREE_COST,
    seed: int = smp.DEFAULT_SEED,
) -> DataFrame:
    """Per round: every positive and exactly K random negatives."""
    return smp.undersample(ingest_labels(spark, base_dir), rounds, cost, seed)


def train_val_split(
    spark: SparkSession, base_dir: str, rounds: int = smp.TREE_ROUNDS, seed: int = smp.DEFAULT_SEED
) -> DataFrame:
    """Per round: exactly ceil(20%) of the trusted labels held out at random."""
    return smp.train_val_split(ingest_labels(spark, base_dir), rounds, smp.VAL_SHARE, seed)


def round_members(
    spark: SparkSession,
    base_dir: str,
    rounds: int = smp.TREE_ROUNDS,
    cost: float = smp.TREE_COST,
    seed: int = smp.DEFAULT_SEED,
) -> DataFrame:
    """Per round: undersampled ids split into training and validation."""
    return smp.round_members(ingest_labels(spark, base_dir), rounds, cost, seed)


def network_members(spark: SparkSession, base_dir: str, seed: int = smp.DEFAULT_SEED) -> DataFrame:
    return round_members(spark, base_dir, smp.NETWORK_ROUNDS, smp.NETWORK_COST, seed)


def class_weights(spark: SparkSession, base_dir: str, seed: int = smp.DEFAULT_SEED) -> DataFrame:
    """Balanced class weights of each network round's training rows."""
    return smp.class_weights(network_members(spark, base_dir, seed))


def assign_batches(spark: SparkSession, base_dir: str, seed: int = smp.DEFAULT_SEED) -> DataFrame:
    """Each network round's training rows in random order, cut into batches of 128."""
    return smp.assign_batches(network_members(spark, base_dir, seed), seed)
