"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np
import pandas as pd

from sensorium.plans import evaluation, profile, profile_sql, series
from tests.oracle import run_duckdb


def test_distinct_counts_within_five_percent(spark, sf01):
    got = profile.approx_channel_distinct_count(spark, sf01).toPandas()
    exact = run_duckdb(profile_sql.EXACT_CHANNEL_DISTINCT_COUNT_SQL, sf01)
    m = got.merge(exact, on=["collection", "channel"], suffixes=("", "_exact"))
    assert len(m) == len(exact) == 80
    rel = (m["distinct"] - m["distinct_exact"]).abs() / m["distinct_exact"].clip(lower=1)
    assert rel.max() <= 0.05


def test_approximate_median_within_one_percent_rank(spark, sf01):
    approx = profile.approx_nonzero_median(spark, sf01).toPandas()
    clean = series.clean_train(spark, sf01).toPandas()
    bad = []
    for (sid, ch), v in approx.set_index(["series_id", "channel"])["value"].items():
        vals = clean.loc[clean.series_id == sid, f"c{ch}"].dropna()
        vals = np.sort(vals[vals != 0].to_numpy())
        if len(vals) == 0:
            if not pd.isna(v):
                bad.append((sid, ch, "value without readings"))
            continue
        slack = max(1.0, 0.01 * len(vals))
        middle = (len(vals) - 1) / 2
        ranks = np.nonzero(vals == v)[0]
        if len(ranks) == 0 or np.min(np.abs(ranks - middle)) > slack:
            bad.append((sid, ch, v))
    assert not bad, bad[:5]


def test_histogram_auc_within_tolerance(spark, sf01):
    exact = evaluation.roc_auc(spark, sf01).toPandas()
    approx = evaluation.approx_roc_auc(spark, sf01).toPandas()
    m = exact.merge(approx, on=["branch", "round"], suffixes=("", "_approx"))
    assert len(m) == len(exact) and (m["n"] == m["n_approx"]).all()
    both = m.dropna(subset=["auc"])
    assert (both["auc"] - both["auc_approx"]).abs().max() <= 0.002
    assert m["auc"].isna().equals(m["auc_approx"].isna())
