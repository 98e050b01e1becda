"""Intermediate tables in the shared checkpoint folder.

Writing a step once and reading it back cuts its lineage, keeps later readers
from computing it again, survives lost executors, and gives Spark the true size
of the table, so that its choice between broadcast and shuffle joins rests on a
measured size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.session import checkpoint_dir


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those whose ids hash lowest: the same ones on every run.

    The hash range that holds about twice as many is cut out first, so that no
    task ever sorts or sends more than that, however many partitions there are.
    """
    share = min(1.0, (2 * rows + 64) / max(1, df.count()))
    place = F.xxhash64(id_col)
    return df.where(F.pmod(place, F.lit(1 << 40)) <= int(share * (1 << 40))).orderBy(F.pmod(place, F.lit(1 << 40)), id_col).limit(rows)
