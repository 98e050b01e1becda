"""Channel correlations against one pair at a time."""

from __future__ import annotations

import numpy as np
import pytest

from sensorium.operators.correlation import channel_correlations
from sensorium.plans import profile
from sensorium.plans.series import clean_train
from sensorium.schema import CHANNELS


def plain(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    both = np.isfinite(x) & np.isfinite(y)
    x, y = x[both], y[both]
    if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return len(x), None
    return len(x), float(np.corrcoef(x, y)[0, 1])


def test_pairs_equal_plain_correlations(spark, sf001):
    values = clean_train(spark, sf001).select(*CHANNELS).toPandas().to_numpy(dtype=float)
    got = profile.channel_correlations(spark, sf001).collect()
    assert len(got) == len({(r.channel_a, r.channel_b) for r in got}) == 780
    for r in got:
        n, corr = plain(values[:, r.channel_a], values[:, r.channel_b])
        assert r.channel_a < r.channel_b and (r.n, r.corr) == (n, corr if corr is None else pytest.approx(corr, abs=1e-9))


def test_size_offset_and_gaps_do_not_matter(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=4000)
    y = x + rng.normal(size=4000)
    huge = np.where(np.arange(4000) == 5, 1.7e308, x)  # its partner has a gap at the huge reading
    gap = np.where(np.arange(4000) == 5, np.nan, y)
    columns = [x, y, -1e307 * x, y + 1e5, huge, gap, np.full(4000, 0.1), np.full(4000, np.inf)]
    names = [f"c{i}" for i in range(len(columns))]
    df = spark.createDataFrame(np.column_stack(columns).tolist(), ", ".join(f"{c} double" for c in names)).repartition(7)
    got = {(r.channel_a, r.channel_b): (r.n, r.corr) for r in channel_correlations(df, names).collect()}
    whole, without = plain(x, y)[1], plain(x, gap)[1]
    assert got[0, 1] == (4000, pytest.approx(whole, abs=1e-9)) and got[0, 3] == (4000, pytest.approx(whole, abs=1e-9))
    assert got[1, 2] == (4000, pytest.approx(-whole, abs=1e-9)) and got[4, 5] == (3999, pytest.approx(without, abs=1e-9))
    assert got[0, 6] == (4000, None) and got[0, 7] == (0, None)
    none = channel_correlations(df.limit(0), names).collect()
    assert len(none) == 28 and {(r.n, r.corr) for r in none} == {(0, None)}
