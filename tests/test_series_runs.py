"""Statistics of series whose steps lie together equal those aggregated across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorium.operators import features
from sensorium.plans import series
from sensorium.session import cut_lineage
from sensorium.sources import steps as cleaning

STATS = ["mode", "variance", "first", "last", "nonzero_mean", "nonzero_median", "max", "missing"]


@pytest.fixture(scope="module")
def steps(spark):
    """Made-up readings of 30 series, with zeros, ties, infinities and missing values; c2 is missing throughout series 3."""
    rng = np.random.default_rng(8)
    rows = []
    for series in range(30):
        for t in rng.permutation(rng.integers(1, 60)).tolist():
            odd = rng.choice([None, 0.0, -0.0, 1.5, 1.5, -2.0, float("inf")], p=[0.2, 0.2, 0.1, 0.2, 0.1, 0.19, 0.01])
            rows.append((series, t, None if odd is None else float(odd), float(rng.normal()), None if series == 3 else float(t)))
    return spark.createDataFrame(rows, "series_id long, t long, c0 double, c1 double, c2 double")


def _rows(df):
    return {r["series_id"]: (r["length"], *[[x if x is None else pytest.approx(x, rel=1e-12, nan_ok=True) for x in r[s]] for s in STATS]) for r in df.collect()}


def test_series_that_lie_together_are_summarized_in_place(steps, monkeypatch):
    want = features.spread_statistics(steps, STATS, ["c0", "c1", "c2"]).collect()
    monkeypatch.setattr(features, "spread_statistics", lambda *_: pytest.fail("aggregated across tasks"))
    together = steps.repartition(3, "series_id").sortWithinPartitions("series_id")
    got = _rows(features.series_statistics(together, STATS, ["c0", "c1", "c2"]))
    assert {r["series_id"]: (r["length"], *[r[s] for s in STATS]) for r in want} == got


def test_scattered_series_get_the_same_statistics(steps):
    want = features.spread_statistics(steps, STATS, ["c0", "c1", "c2"]).collect()
    got = _rows(features.series_statistics(steps.repartition(5), STATS, ["c0", "c1", "c2"]))
    assert {r["series_id"]: (r["length"], *[r[s] for s in STATS]) for r in want} == got


def test_only_split_series_are_read_again(spark, tmp_path, monkeypatch, capsys):
    """Made-up steps of four series in one file, those of series 7 in two places."""
    ids = [7, 7, 1, 1, 2, 2, 3, 7]
    pq.write_table(pa.table({"series_id": ids, "t": list(range(8)), "c0": [float(i) for i in range(8)]}), tmp_path / "steps.parquet")
    stored = []
    monkeypatch.setattr(features, "cut_lineage", lambda df: stored.append(df) or cut_lineage(df))
    found = features.series_statistics(spark.read.parquet(str(tmp_path / "steps.parquet")), ["last", "max"], ["c0"]).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, [3.0], [3.0]), (2, 2, [5.0], [5.0]), (3, 1, [6.0], [6.0]), (7, 3, [7.0], [7.0])]
    stored[2].explain()
    assert "EqualTo(series_id,7)" in capsys.readouterr().out


def test_more_rows_are_cleaned_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    raw = spark.range(200).selectExpr("id % 50 series_id", "cast(id div 50 as int) t", "current_timestamp() loaded_at", "double(id) c0")
    raw.write.parquet(str(tmp_path / "train_steps.parquet"))
    clean = series.clean_train(spark, str(tmp_path), ["c0"])
    assert clean.rdd.getNumPartitions() == 20 and clean.count() == 200
