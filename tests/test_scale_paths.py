"""The skew-safe rank and quantile helpers equal the one-window forms they replace."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.operators.quantiles import exact_quantiles
from sensorium.operators.ranking import (
    bucketed_running_sums,
    hash_bucket,
    int_bucket,
    plain_running_sums,
    range_running_sums,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Group 0 holds a third of the rows (the hot key); keys unique within a group."""
    rnd = random.Random(5)
    rows = []
    for g, n in [(0, 3000), (1, 2000), (2, 1500), (3, 1), (4, 2500)]:
        keys = rnd.sample(range(1_000_000), n)
        rows += [(g, k, rnd.choice([0, 1, 1, 2])) for k in keys]
    return spark.createDataFrame(rows, "g int, k long, w long").repartition(7)


def _as_dict(df, name):
    return {(r["g"], r["k"]): r[name] for r in df.select("g", "k", name).collect()}


def test_bucketed_ranks_equal_plain_window(skewed):
    plain = _as_dict(plain_running_sums(skewed, ["g"], ["k"], {"s": F.col("w")}), "s")
    for bucket in (int_bucket("k", 6), hash_bucket("k", 20)):
        got = bucketed_running_sums(skewed, ["g"], ["k"], bucket, {"s": F.col("w")})
        assert _as_dict(got, "s") == plain


def test_range_running_sums_equal_plain_window(skewed):
    plain = _as_dict(plain_running_sums(skewed, ["g"], ["k"], {"s": F.col("w")}), "s")
    got = range_running_sums(skewed, ["g"], ["k"], {"s": F.col("w")}, partitions=11)
    assert _as_dict(got, "s") == plain


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(2)
    vals = np.concatenate([rnd.normal(size=997), np.full(400, 3.0), [np.inf]])
    df = spark.createDataFrame([(int(i % 2), float(v)) for i, v in enumerate(vals)] + [(0, None)], "g int, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, 5).collect()}
    for g in (0, 1):
        sub = vals[np.arange(len(vals)) % 2 == g]
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            assert got[g][name] == pytest.approx(float(np.quantile(sub, p)), rel=1e-12)
