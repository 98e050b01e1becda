"""Cleaning of delivered step rows.

Steps arrive in chunks; a chunk may be delivered twice (exact copies) or
re-delivered later with corrected values.  The valid reading of a step is the
row with the latest ``loaded_at``; rows tied on it are identical.  NaN readings
become NULL so that NULL is the only missing marker downstream.

Plan: rows are dealt by ``(series_id, block of 4096 steps)`` and the latest row
of each step is picked within its block.  A very long series is spread over many
tasks, while the steps of an ordinary one stay together, so the per-series
aggregations that follow send about one record per series and block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.columns import nan_to_null
from sensorium.schema import CHANNELS


#: A block holds ``2**BLOCK_BITS`` consecutive steps of a series.
BLOCK_BITS = 12
#: Delivered rows that a task cleans, about; it sorts them in memory.
ROWS_PER_TASK = 500_000


def latest_rows(raw: DataFrame, key: list[str], order_col: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_col``."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return raw.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def clean_steps(raw: DataFrame, channels: list[str] | None = None, keep_loaded_at: bool = False, rows: int = 0) -> DataFrame:
    """Deduplicated steps: one row per (series_id, t), NaN readings as NULL.

    A row without a series id or step is not a step and is dropped.  Stating
    that here, rather than leaving it to be inferred from a later join, keeps
    every use of the cleaned steps the same plan, so a job that aggregates
    them twice (statistics and modes) reads and shuffles the steps once.

    ``rows``, the number of delivered rows, adds tasks where the session's usual
    number of them would leave each with too many rows.
    """
    channels = CHANNELS if channels is None else channels
    cols = ["series_id", "t"] + channels + (["loaded_at"] if keep_loaded_at else [])
    keyed = raw.filter(F.col("series_id").isNotNull() & F.col("t").isNotNull())
    block = F.shiftright("t", BLOCK_BITS).alias("_block")
    tasks = -(-rows // ROWS_PER_TASK)
    more = [tasks] if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    dealt = keyed.select("series_id", block, "t", "loaded_at", *channels).repartition(*more, "series_id", "_block")
    latest = latest_rows(dealt, ["series_id", "_block", "t"])
    return latest.select(
        "series_id",
        "t",
        *[nan_to_null(c).alias(c) for c in channels],
        *(["loaded_at"] if keep_loaded_at else []),
    ).select(*cols)


def with_collection(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("collection"), *df.columns)


def both_collections(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union of the two collections, tagged; ids of the two never mix."""
    return with_collection(train, "train").unionByName(with_collection(test, "test"))
