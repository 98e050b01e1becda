"""The channel drift report against a brute-force pandas computation.

Bin counts, missing shares and the stability index are recomputed exactly
from the returned bin edges; each edge must sit at its training decile within
the quantile summary's rank error.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from sensorium.operators.profile import DRIFT_EDGES, PSI_FLOOR
from sensorium.plans import profile
from sensorium.plans.series import clean_test, clean_train
from sensorium.schema import CHANNELS


def _finite(s):
    v = s.to_numpy(dtype=float, na_value=np.nan)
    return v[np.isfinite(v)]


def _check(spark, base):
    got = {r["channel"]: r for r in profile.channel_drift_report(spark, base).collect()}
    assert sorted(got) == list(range(40))
    train = clean_train(spark, base).select(*CHANNELS).toPandas()
    test = clean_test(spark, base).select(*CHANNELS).toPandas()
    for c in CHANNELS:
        r = got[int(c[1:])]
        tr, te = _finite(train[c]), _finite(test[c])
        assert r["train_rows"] == len(train) and r["test_rows"] == len(test)
        assert r["train_missing_share"] == pytest.approx(train[c].isna().mean())
        assert r["test_missing_share"] == pytest.approx(test[c].isna().mean())
        if len(tr) == 0:
            assert r["edges"] is None and r["psi"] is None
            continue
        edges = r["edges"]
        assert len(edges) == len(DRIFT_EDGES)
        for p, e in zip(DRIFT_EDGES, edges):
            assert (tr < e).mean() <= p + 2e-3 and (tr <= e).mean() >= p - 2e-3
        bins_tr = np.bincount((tr[:, None] > np.asarray(edges)[None, :]).sum(axis=1), minlength=10)
        bins_te = np.bincount((te[:, None] > np.asarray(edges)[None, :]).sum(axis=1), minlength=10)
        assert list(r["train_bins"]) == bins_tr.tolist()
        assert list(r["test_bins"]) == bins_te.tolist()
        if len(te) == 0:
            assert r["psi"] is None
            continue
        p = np.maximum(bins_tr / bins_tr.sum(), PSI_FLOOR)
        q = np.maximum(bins_te / bins_te.sum(), PSI_FLOOR)
        assert r["psi"] == pytest.approx(float(((q - p) * np.log(q / p)).sum()), rel=1e-9, abs=1e-12)
        assert r["psi"] >= 0 and math.isfinite(r["quantile_shift"])


def test_drift_report_matches_brute_force(spark, sf01):
    _check(spark, sf01)


def test_drift_report_on_dirty_tables(spark, odd_dir):
    _check(spark, odd_dir)
