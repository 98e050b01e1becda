"""Seeded, partition-independent random keys.

A random draw is expressed as an order by a 64-bit hash of
``(seed, purpose, ids...)``.  The hash depends only on the row's own values, so
the draw is the same whatever the partitioning, task retries or row order, and
different purposes (shuffle, split, subsample, ...) draw independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed: int, purpose: str, *ids: Column | str) -> Column:
    """Uniform signed 64-bit key for ordering rows at random, reproducibly."""
    cols = [F.col(i) if isinstance(i, str) else i for i in ids]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
