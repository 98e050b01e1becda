"""Run reference SQL in DuckDB over a dataset folder and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "train_steps",
    "test_steps",
    "series_labels",
    "npy_files",
    "val_scores",
    "test_scores",
    "staged_scores",
    "network_weights",
]


def run_duckdb(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        if a is None or b is None:
            return a is None and b is None
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (np.integer, int, bool, np.bool_)) and isinstance(b, (np.integer, int, bool, np.bool_)):
        return int(a) == int(b)
    return str(a) == str(b)


def compare(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert that a Spark DataFrame equals the expected rows (any order).

    NULL and NaN compare equal to each other (the expected side may come
    from pandas, which does not keep them apart).
    """
    got = spark_df.toPandas()
    cols = list(got.columns)
    expected = expected[cols] if set(cols) <= set(expected.columns) else expected
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs expected {len(expected)}"
    if key:
        dup = got.duplicated(subset=key).sum()
        assert dup == 0, f"{dup} duplicate keys in Spark result"
        g = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    else:
        g, e = got.reset_index(drop=True), expected.reset_index(drop=True)
    for k in key:
        ks = [str(x) for x in g[k]]
        ke = [str(x) for x in e[k]]
        assert ks == ke, f"key column {k} differs"
    bad = []
    for c in cols:
        for i, (x, y) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            if not _same(x, y, rel, abs_tol):
                bad.append((c, {k: g[k][i] for k in key}, x, y))
                if len(bad) > 5:
                    break
    assert not bad, f"{len(bad)}+ values differ, e.g. {bad[:5]}"
