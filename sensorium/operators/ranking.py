"""Exact ranks and running sums inside groups, without sending a group to one task.

``Window.partitionBy(group).orderBy(key)`` puts a whole group into one task.
When a group can be huge (a round of a billion ids, the held-out scores of a
round, one very long recording) that task becomes the job.  Two exact
replacements are offered; both give the same numbers as the plain window,
which the tests use as their oracle.

``bucketed_running_sums`` - for keys with a cheap order-preserving bucket
    (uniform hashes: leading bits; step positions: ``t >> 12``).  Bucket totals
    form a small table whose per-group running totals are joined back; the
    window then runs per ``(group, bucket)``, whose size the bucket bounds.

``range_running_sums`` - for keys of unknown distribution (scores, readings,
    ids).  Spark's range partitioner samples the keys, so every partition holds
    a similar share of rows even when one group dominates.  Per-partition
    totals of each group are tiny (at most groups + partitions rows); their
    running totals plus a window per ``(group, partition)`` give exact results.
    The sorted, numbered rows are checkpointed so that partition numbers stay
    fixed when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.session import cut_lineage

_UNB = Window.unboundedPreceding


def hash_bucket(key: Column | str, bits: int = 20) -> Column:
    """Order-preserving bucket of a signed 64-bit key: its leading ``bits`` bits."""
    key = F.col(key) if isinstance(key, str) else key
    return F.shiftright(key, 64 - bits)


def int_bucket(key: Column | str, shift: int = 12) -> Column:
    """Order-preserving bucket of an integer key: blocks of ``2**shift`` values."""
    key = F.col(key) if isinstance(key, str) else key
    return F.shiftright(key, shift)


def _weights(weights: dict[str, Column] | None) -> dict[str, Column]:
    return {"rank": F.lit(1).cast("long")} if not weights else weights


def bucketed_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    bucket: Column,
    weights: dict[str, Column] | None = None,
) -> DataFrame:
    """Inclusive running sums of ``weights`` in ``order_cols`` order within each group.

    ``bucket`` must not decrease along ``order_cols`` within a group, and the
    order must be total (include a unique tie-breaker).  Without ``weights`` a
    1-based ``rank`` column is added.
    """
    weights = _weights(weights)
    group_cols = list(group_cols)
    names = list(weights)
    b = df.withColumn("_bkt", bucket)
    for name, w in weights.items():
        b = b.withColumn(f"_w_{name}", w)
    totals = b.groupBy(*group_cols, "_bkt").agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*group_cols).orderBy("_bkt").rowsBetween(_UNB, -1)
    offsets = totals.select(
        *group_cols,
        "_bkt",
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    within = Window.partitionBy(*group_cols, "_bkt").orderBy(*order_cols).rowsBetween(_UNB, Window.currentRow)
    joined = b.join(offsets, [*group_cols, "_bkt"])
    out = joined.select(
        *df.columns,
        *[(F.col(f"_o_{n}") + F.sum(f"_w_{n}").over(within)).alias(n) for n in names],
    )
    return out


def range_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``weights`` in ``order_cols`` order within each group.

    Works for any key distribution.  The order must be total within a group.
    Without ``weights`` a 1-based ``rank`` column is added.
    """
    spark = df.sparkSession
    weights = _weights(weights)
    group_cols, order_cols = list(group_cols), list(order_cols)
    names = list(weights)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df
    for name, w in weights.items():
        keyed = keyed.withColumn(f"_w_{name}", w)
    ordered = (
        keyed.repartitionByRange(n, *group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("_part", F.spark_partition_id())
    )
    ordered = cut_lineage(ordered)
    blocks = ordered.groupBy(*group_cols, "_part").agg(*[F.sum(f"_w_{x}").alias(f"_t_{x}") for x in names])
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(_UNB, -1)
    offsets = blocks.select(
        *group_cols,
        "_part",
        *[F.coalesce(F.sum(f"_t_{x}").over(before), F.lit(0)).alias(f"_o_{x}") for x in names],
    )
    # At most (groups + partitions) rows: each partition holds a contiguous key
    # range, so it starts at most one group that began in an earlier partition.
    within = Window.partitionBy(*group_cols, "_part").orderBy(*order_cols).rowsBetween(_UNB, Window.currentRow)
    joined = ordered.join(offsets, [*group_cols, "_part"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{x}") + F.sum(f"_w_{x}").over(within)).alias(x) for x in names],
    )


def plain_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    weights: dict[str, Column] | None = None,
) -> DataFrame:
    """The one-window form: exact, but a group runs in one task.  For small groups and tests."""
    weights = _weights(weights)
    w = Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(_UNB, Window.currentRow)
    return df.select(*df.columns, *[F.sum(c).over(w).alias(n) for n, c in weights.items()])
