"""Blend weights, screening and raw files against plain recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from sensorium.operators.features import feature_names, series_features
from sensorium.plans import evaluation, scores, series
from sensorium.plans.labels import ingest_labels
from sensorium.schema import CHANNELS
from sensorium.sources import labels, tables


def pair_auc(label, value) -> float:
    """Share of (positive, negative) pairs in which the positive is higher, ties half."""
    label, value = np.asarray(label), np.asarray(value, float)
    high, low = value[label == 1][:, None], value[label == 0][None, :]
    return float(((high > low) + 0.5 * (high == low)).mean())


def test_blend_weight_is_the_best_on_held_out_series(spark, sf01):
    clean = ingest_labels(spark, sf01).toPandas().set_index("series_id").label

    def means(table):
        rows = table(spark, sf01).toPandas().drop_duplicates().dropna(subset=["score"])
        return rows.pivot_table(index="series_id", columns="branch", values="score", aggfunc="mean")

    held = means(tables.val_scores).dropna().join(clean, how="inner")
    aucs = {w: round(pair_auc(held.label, (w * held.trees + (100 - w) * held.network) / 100), 9) for w in range(0, 101, 5)}
    best = min(aucs, key=lambda w: (-aucs[w], abs(w - 50), w))
    got = scores.tuned_blend_predictions(spark, sf01).toPandas().set_index("series_id")
    assert set(got.tree_pct) == {best}
    assert len(got) == tables.test_scores(spark, sf01).select("series_id").distinct().count()
    test = means(tables.test_scores)
    want = (best * test.trees + (100 - best) * test.network) / 100
    np.testing.assert_allclose(got.score, want.reindex(got.index), rtol=1e-12)


def test_screening_equals_pair_counts(spark, sf001):
    got = evaluation.screen_series_statistics(spark, sf001).toPandas().set_index("feature")
    assert sorted(got.index) == sorted(feature_names(CHANNELS, extended=True)) and len(got) == 321
    table = series_features(series.clean_train(spark, sf001), CHANNELS, extended=True).join(ingest_labels(spark, sf001), "series_id").toPandas()
    assert set(got.n) == {len(table)}
    values = np.stack(table.features)
    for slot, name in enumerate(feature_names(CHANNELS, extended=True)):
        if slot % 16 == 0 or name == "length":
            assert got.auc[name] == pytest.approx(pair_auc(table.label, np.round(values[:, slot], 6)), abs=1e-9), name


def test_label_file_with_another_header_is_refused(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("series,class\n1,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        labels.read_labels_csv(spark, str(tmp_path / "labels.csv")).collect()
