"""Jobs of the sequence network: scaling, filters and scoring with stored weights over the step tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import network as net
from sensorium.operators import sampling as smp
from sensorium.operators import sequence as seq
from sensorium.operators.ranking import int_bucket
from sensorium.plans.labels import ingest_labels
from sensorium.plans.sequence import fixed_length_tensor
from sensorium.plans.series import clean_test, clean_train
from sensorium.schema import CHANNELS
from sensorium.session import cut_lineage
from sensorium.sources import tables
from sensorium.sources.steps import BLOCK_BITS


def _training_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean training steps of series with a trusted label (never test rows).

    Labels are first matched to the blocks of each series, a small table, so
    steps travel by series and block and a long recording is spread over tasks.
    """
    block = int_bucket("t", BLOCK_BITS).alias("_block")
    blocks = tables.train_steps(spark, base_dir).select("series_id", block).distinct()
    trusted = blocks.join(ingest_labels(spark, base_dir).select("series_id"), "series_id", "left_semi")
    steps = clean_train(spark, base_dir).select("*", block)
    return steps.join(trusted, ["series_id", "_block"], "left_semi").drop("_block")


def channel_normalization_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: rows, mean and population variance of filled training readings."""
    return net.channel_stats(cut_lineage(_training_steps(spark, base_dir).select(*CHANNELS)))


def standardize_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean test reading scaled by the training channel statistics."""
    stats = channel_normalization_stats(spark, base_dir)
    return net.standardize(clean_test(spark, base_dir), stats)


def _filter_inputs(spark: SparkSession, base_dir: str, weight_round: int) -> tuple[DataFrame, net.Weights]:
    """Clean test steps with their next step, and the weights of one stored round."""
    w = net.load_weights(tables.network_weights(spark, base_dir), [weight_round])[weight_round]
    return net.with_next_step(cut_lineage(seq.with_positions(clean_test(spark, base_dir)))), w


def temporal_convolution(spark: SparkSession, base_dir: str, weight_round: int = 0) -> DataFrame:
    """Width-1 and width-2 sigmoid filter responses (128) at every clean test step."""
    return net.convolve(*_filter_inputs(spark, base_dir, weight_round))


def global_max_pool(spark: SparkSession, base_dir: str, weight_round: int = 0) -> DataFrame:
    """Largest response of each of the 128 filters over each test series."""
    return net.max_pool(*_filter_inputs(spark, base_dir, weight_round))


def score_sequence_network(spark: SparkSession, base_dir: str, seed: int = smp.DEFAULT_SEED) -> DataFrame:
    """Scores of every test series under each stored network round."""
    weights = net.load_weights(tables.network_weights(spark, base_dir))
    return net.score_matrices(fixed_length_tensor(spark, base_dir, seed), weights)


def score_test_round_models(spark: SparkSession, base_dir: str, seed: int = smp.DEFAULT_SEED) -> DataFrame:
    """Mean score of every test series over the stored network rounds."""
    per_round = score_sequence_network(spark, base_dir, seed)
    return per_round.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("rounds"), F.avg("score").alias("score")
    )

