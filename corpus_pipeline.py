"""Turn raw documents into a training mix: drop toxic texts, near copies and benchmark leaks, then weigh the sources.

Every stage takes ``(spark, docs, base_dir)``, works on all rows that the stage
before kept, and returns a DataFrame with the same columns; the last one returns
the mix, one row per document.  Between stages the documents are written as
Parquet to the shared checkpoint folder, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.llm import decontamination, queries, simhash, toxicity
from sensorium.llm.scratch import materialize
from sensorium.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, read_table(spark, base_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group whose fingerprints lie within two bits: the one with the smallest id."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes so that the sources reach their weights."""
    return queries.mix_summary(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of a dataset folder's documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
