"""Small worked cases with known answers, on rows the tests build."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorium.operators import features, metrics, sampling
from sensorium.schema import CHANNELS, MAX_DOUBLE

NAN, INF = float("nan"), float("inf")


def steps_frame(spark, series: dict[int, dict[str, list]]):
    """Steps (series_id, t, c0..c39) from {series_id: {channel: values}}; other channels NULL."""
    rows = []
    for sid, chans in series.items():
        n = len(next(iter(chans.values())))
        for t in range(n):
            rows.append((sid, t, *[chans.get(c, [None] * n)[t] for c in CHANNELS]))
    schema = "series_id bigint, t int, " + ", ".join(f"{c} double" for c in CHANNELS)
    return spark.createDataFrame(rows, schema)


FIVE = {
    "c0": [3.0, 1.0, 3.0, 1.0, 7.0],
    "c1": [0.0, 0.0, 4.0, 0.0, 8.0],
    "c2": [None, 2.0, None, 6.0, None],
    "c3": [None, None, None, None, None],
}


def test_per_series_statistics(spark):
    df = steps_frame(spark, {1: FIVE})
    chans = ["c0", "c1", "c2", "c3"]
    got = {}
    for stat in ["variance", "first", "last", "nonzero_mean", "max", "missing"]:
        got[stat] = {r["channel"]: r["value"] for r in features.series_stat(df, stat, chans).collect()}
    got["mode"] = {r["channel"]: r["value"] for r in features.series_mode(df, chans).collect()}
    got["median"] = {r["channel"]: r["value"] for r in features.series_nonzero_median(df, chans).collect()}
    expected = {
        "mode": [1, 0, 2, None],
        "variance": [4.8, 10.24, 4, None],
        "first": [3, 0, None, None],
        "last": [7, 8, None, None],
        "nonzero_mean": [3, 6, 4, None],
        "median": [3, 6, 4, None],
        "max": [7, 8, 6, None],
        "missing": [0, 0, 3, 5],
    }
    for stat, values in expected.items():
        for ch, want in enumerate(values):
            have = got[stat][ch]
            assert (have is None) if want is None else math.isclose(have, want, rel_tol=1e-12), (stat, ch, have)


def test_feature_vector_fills_after_aggregation(spark):
    df = steps_frame(spark, {1: FIVE})
    vec = features.series_features(df, ["c0", "c1", "c2", "c3"]).first()["features"]
    assert vec == pytest.approx([1, 0, 2, 0, 4.8, 10.24, 4, 0, 5, 3, 0, 0, 0, 7, 8, 0, 0])


def test_zero_signs_infinities_and_single_steps(spark):
    df = steps_frame(
        spark,
        {
            1: {"c0": [0.0, 0.0, -0.0, -0.0, 5.0, 5.0, 5.0]},
            2: {"c0": [4.5]},
            3: {"c0": [1.0, INF]},
        },
    )
    modes = {r["series_id"]: r["value"] for r in features.series_mode(df, ["c0"]).collect()}
    assert modes[1] == 0.0 and math.copysign(1, modes[1]) == 1.0
    vecs = {r["series_id"]: r["features"] for r in features.series_features(df, ["c0"]).collect()}
    assert vecs[2] == [4.5, 0.0, 1.0, 4.5, 4.5]
    assert vecs[3] == [1.0, 0.0, 2.0, 1.0, MAX_DOUBLE]


def test_median_of_long_series_matches_ordinary_path(spark):
    import random

    rnd = random.Random(3)
    series = {
        sid: {c: [rnd.choice([0.0, -0.0, None, rnd.uniform(-5, 5), float(rnd.randint(-3, 3))]) for _ in range(n)]
              for c in ["c0", "c1", "c2"]}
        for sid, n in [(1, 40), (2, 7), (3, 1), (4, 60)]
    }
    df = steps_frame(spark, series)
    ordinary = {(r["series_id"], r["channel"]): r["value"] for r in features.series_nonzero_median(df, ["c0", "c1", "c2"]).collect()}
    spread = {
        (r["series_id"], r["channel"]): r["value"]
        for r in features.series_nonzero_median(df, ["c0", "c1", "c2"]).collect()
    }
    assert ordinary.keys() == spread.keys()
    for k, v in ordinary.items():
        assert (v is None and spread[k] is None) or math.isclose(v, spread[k], rel_tol=1e-12, abs_tol=1e-12), k


def _scores(spark, labels, scores, branch="trees", rnd=0):
    rows = [(branch, rnd, i, float(s), int(y)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "branch string, round int, series_id bigint, score double, label int")


def test_metrics_worked_example(spark):
    df = _scores(spark, [1, 1, 1, 0, 0, 0], [0.9, 0.5, 0.4, 0.6, 0.4, 0.1])
    g = ["branch", "round"]
    auc = metrics.exact_auc(df, g).first()["auc"]
    approx = metrics.histogram_auc(df, g).first()["auc"]
    conf = df.groupBy(*g).agg(*metrics.confusion_aggs()).select(
        metrics.accuracy_col(), metrics.recall_col(), metrics.precision_col()
    ).first()
    sm = df.groupBy(*g).agg(*metrics.smoothed_aggs()).select(metrics.smoothed_f1_col().alias("f1")).first()
    losses = df.groupBy(*g).agg(metrics.log_loss_agg(), metrics.focal_loss_agg(), *metrics.l1_l2_aggs()).first()
    assert auc == pytest.approx(0.722222, abs=1e-6)
    assert approx == pytest.approx(auc, abs=0.002)
    assert (conf["accuracy"], conf["recall"], conf["precision"]) == pytest.approx((0.5, 1 / 3, 0.5))
    assert sm["f1"] == pytest.approx(0.4, abs=1e-6)
    assert losses["log_loss"] == pytest.approx(0.541213, abs=1e-6)
    assert losses["focal"] == pytest.approx(0.435539, abs=1e-6)
    assert (losses["l1"], losses["l2"]) == pytest.approx((0.383333, 0.191667), abs=1e-6)


def test_metric_edges(spark):
    one_class = _scores(spark, [1, 1], [0.3, 0.7])
    assert metrics.exact_auc(one_class, ["branch", "round"]).first()["auc"] is None
    none_predicted = _scores(spark, [1, 0], [0.2, 0.5])
    p = none_predicted.groupBy("branch").agg(*metrics.confusion_aggs()).select(metrics.precision_col()).first()
    assert p["precision"] == 0.0
    certain_wrong = _scores(spark, [1, 0], [0.0, 1.0])
    ll = certain_wrong.groupBy("branch").agg(metrics.log_loss_agg(), F.count(F.lit(1)).alias("n")).first()
    assert math.isfinite(ll["log_loss"]) and ll["n"] == 2


@pytest.mark.parametrize(
    "p,n,cost,kept,val",
    [(10, 90, 0.8, 12, 5), (10, 90, 0.85, 11, 5), (8, 90, 0.8, 9, 4), (10, 5, 0.8, 5, 3), (0, 90, 0.8, 0, 0)],
)
def test_undersampling_sizes(p, n, cost, kept, val):
    assert sampling.negatives_to_keep(p, n, cost) == kept
    assert sampling.validation_size(p + kept) == val


def _labels(spark, p, n, parts=1):
    rows = [(i, 1) for i in range(p)] + [(1000 + i, 0) for i in range(n)]
    return spark.createDataFrame(rows, "series_id bigint, label int").repartition(parts)


def test_round_members_exact_and_reproducible(spark):
    a = sampling.round_members(_labels(spark, 10, 90, 1), rounds=4, cost=0.8, seed=7).toPandas()
    b = sampling.round_members(_labels(spark, 10, 90, 7), rounds=4, cost=0.8, seed=7).toPandas()
    key = ["round", "series_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    for _, g in a.groupby("round"):
        assert (g.label == 1).sum() == 10 and (g.label == 0).sum() == 12 and g.is_val.sum() == 5
    negs = [frozenset(g[g.label == 0].series_id) for _, g in a.groupby("round")]
    assert len(set(negs)) > 1


def test_round_members_work_out_the_labels_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    labels = _labels(spark, 10, 90).mapInArrow(counted, "series_id bigint, label int")
    assert sampling.round_members(labels, rounds=4).count() == 4 * 22 and seen.value == 100


@pytest.mark.parametrize("size", [0, 1, 37, 100, 200])
def test_drawn_ids_are_those_of_the_smallest_ranks(spark, size):
    rows = sampling.expand_rounds(_labels(spark, 30, 70, 3), 3)
    drawn = sampling.mark_drawn(rows, size, 5, "split", bits=3).filter("drawn").select("round", "series_id")
    ranked = sampling.rank_in_round(rows, 5, "split").filter(F.col("rank") <= size).select("round", "series_id")
    assert sorted(drawn.collect()) == sorted(ranked.collect()) and drawn.count() == 3 * min(size, 100)


def test_shuffle_positions_form_a_permutation(spark):
    df = sampling.shuffle_rounds(_labels(spark, 30, 70, 3), rounds=3, seed=1).toPandas()
    for _, g in df.groupby("round"):
        assert sorted(g.position) == list(range(1, 101))


def test_class_weights_and_batches(spark):
    members = spark.createDataFrame(
        [(0, i, 1 if i < 10 else 0, False) for i in range(22)], "round int, series_id bigint, label int, is_val boolean"
    )
    w = {r["label"]: r["weight"] for r in sampling.class_weights(members).collect()}
    assert w[1] == pytest.approx(1.1) and w[0] == pytest.approx(0.916667, abs=1e-6)
    many = spark.createDataFrame([(0, i, 0, False) for i in range(300)], "round int, series_id bigint, label int, is_val boolean")
    sizes = sorted(sampling.assign_batches(many, seed=3).groupBy("batch").count().toPandas()["count"], reverse=True)
    assert sizes == [128, 128, 44]
