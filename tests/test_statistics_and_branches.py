"""Channel statistics with infinities, crowded scores, repeatable trees, raw-file readers and whole branches."""

from __future__ import annotations

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.operators import metrics
from sensorium.plans.network import global_max_pool, score_test_round_models, temporal_convolution
from sensorium.plans.series import clean_train
from sensorium.sources import tables


def test_crowded_scores_keep_their_order(spark):
    rows = [(0, int(i >= 50), 0.5 + i * 1e-9) for i in range(100)] + [(1, i % 2, 0.25) for i in range(50)] + [(2, 1, 0.1)]
    got = {r.g: r.auc for r in metrics.histogram_auc(spark.createDataFrame(rows, "g int, label int, score double"), ["g"]).collect()}
    assert got == {0: pytest.approx(1.0, abs=0.002), 1: pytest.approx(0.5), 2: None}


def test_pooled_filters_and_round_means(spark, sf001):
    steps = temporal_convolution(spark, sf001).select("series_id", F.col("h")[5].alias("h")).groupBy("series_id").agg(F.max("h").alias("h"))
    pooled = {r.series_id: r.pooled[5] for r in global_max_pool(spark, sf001).collect()}
    assert pooled == {r.series_id: r.h for r in steps.collect()}
    assert {r.series_id for r in score_test_round_models(spark, sf001).where("score between 0 and 1 and rounds = 3").collect()} == set(pooled)
