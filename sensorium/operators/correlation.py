"""How closely the readings of every two channels go together.

Channels have gaps in different places, so each pair has its own rows, ranges
and means.  Every batch of steps is summed up in an Arrow function as one record
per pair; Spark merges the records, first the ranges, then the means, then the
co-moments.  Readings are taken relative to the range of their pair, so neither
huge readings nor a large offset cost precision, and nothing overflows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.schema import CHANNELS
from sensorium.session import cut_lineage

_SIDE = "low_{0} double, high_{0} double, mean_{0} double, dev_{0} double"
PARTIAL_SCHEMA = f"channel_a int, channel_b int, n bigint, {_SIDE.format('a')}, {_SIDE.format('b')}, joint double"


def _relative(x: np.ndarray, both: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per column: lowest and highest marked reading, mean within that range (0 to 1), and deviations from it."""
    low = np.where(both, x, np.inf).min(axis=0)
    high = np.where(both, x, -np.inf).max(axis=0)
    width = high / 2 - low / 2
    placed = np.where(both, x / 2 - low / 2, 0.0) / np.where(width > 0, width, 1.0)
    mean = placed.sum(axis=0) / n
    return low, high, mean, np.where(both, placed - mean, 0.0)


def pair_moments(x: np.ndarray) -> pd.DataFrame:
    """One record for every pair of columns of ``x`` that have finite values in a common row."""
    finite = np.isfinite(x)
    out = []
    for b in range(1, x.shape[1]):
        rows = finite[:, b]
        both = finite[rows, :b]
        n = both.sum(axis=0)
        a = np.flatnonzero(n)
        if len(a) == 0:
            continue
        both, n, left = both[:, a], n[a], x[rows][:, a]
        low_a, high_a, mean_a, dev_a = _relative(left, both, n)
        low_b, high_b, mean_b, dev_b = _relative(np.broadcast_to(x[rows, b, None], left.shape), both, n)
        out.append(pd.DataFrame({
            "channel_a": a, "channel_b": b, "n": n,
            "low_a": low_a, "high_a": high_a, "mean_a": mean_a, "dev_a": (dev_a**2).sum(axis=0) / n,
            "low_b": low_b, "high_b": high_b, "mean_b": mean_b, "dev_b": (dev_b**2).sum(axis=0) / n,
            "joint": (dev_a * dev_b).sum(axis=0) / n,
        }))
    return pd.concat(out) if out else pd.DataFrame()


def _partial_moments(steps: DataFrame, channels: Sequence[str]) -> DataFrame:
    schema = pa.schema([
        (name, {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}[kind])
        for name, kind in (field.split() for field in PARTIAL_SCHEMA.split(", "))
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            with np.errstate(invalid="ignore"):  # missing readings are masked after the arithmetic
                moments = pair_moments(x)
            if len(moments):
                yield pa.RecordBatch.from_pandas(moments, schema=schema, preserve_index=False)

    return steps.select(*channels).mapInArrow(run, PARTIAL_SCHEMA)


def channel_correlations(steps: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """(channel_a, channel_b, n, corr) for every pair of channels, by position in ``channels``.

    ``n`` counts the steps at which both readings are finite, and ``corr`` is
    their Pearson correlation over these steps.  It is NULL for fewer than two
    steps and where one of the channels is constant over them.
    """
    pair = ["channel_a", "channel_b"]
    parts = cut_lineage(_partial_moments(steps, channels))
    ranges = parts.groupBy(*pair).agg(*[f(f"{end}_{s}").alias(f"{end}est_{s}") for s in "ab" for end, f in (("low", F.min), ("high", F.max))])

    def rescaled(s: str) -> list[Column]:
        """Mean and scale of a record within the range of the whole pair."""
        low, width = F.col(f"low_{s}") / 2, F.col(f"high_{s}") / 2 - F.col(f"low_{s}") / 2
        lowest, whole = F.col(f"lowest_{s}") / 2, F.col(f"highest_{s}") / 2 - F.col(f"lowest_{s}") / 2
        return [F.try_divide(low - lowest + F.col(f"mean_{s}") * width, whole).alias(f"m_{s}"), F.try_divide(width, whole).alias(f"w_{s}")]

    # Two small tables of one row per pair of channels are broadcast.
    placed = parts.join(F.broadcast(ranges), pair).select(*pair, "n", "dev_a", "dev_b", "joint", *rescaled("a"), *rescaled("b"))
    means = placed.groupBy(*pair).agg(*[(F.sum(F.col("n") * F.col(f"m_{s}")) / F.sum("n")).alias(f"centre_{s}") for s in "ab"])
    off = {s: F.col(f"m_{s}") - F.col(f"centre_{s}") for s in "ab"}
    spread = {s: F.sum(F.col("n") * (F.col(f"dev_{s}") * F.col(f"w_{s}") ** 2 + off[s] ** 2)) for s in "ab"}
    joint = F.sum(F.col("n") * (F.col("joint") * F.col("w_a") * F.col("w_b") + off["a"] * off["b"]))
    corr = F.try_divide(joint, F.sqrt(spread["a"]) * F.sqrt(spread["b"]))
    found = placed.join(F.broadcast(means), pair).groupBy(*pair).agg(
        F.sum("n").alias("n"), F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr")
    )
    ids = steps.sparkSession.range(len(channels)).select(F.col("id").cast("int").alias("channel_b"))
    pairs = ids.filter("channel_b > 0").select(F.explode(F.sequence(F.lit(0), F.col("channel_b") - 1)).alias("channel_a"), "channel_b")
    return pairs.join(found, pair, "left").select(*pair, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "corr")
