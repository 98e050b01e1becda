"""Readers for the stored tables of a dataset folder.

A dataset folder holds one Parquet table per name.  Readers only declare scans:
column pruning and filter pushdown reach the Parquet reader because every later
step is a plain DataFrame expression.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def train_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "train_steps")


def test_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "test_steps")


def series_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series_labels")


def npy_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "npy_files")


def val_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "val_scores")


def test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "test_scores")


def staged_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_scores")


def network_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "network_weights")
