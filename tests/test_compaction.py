"""Merging the files of past batches keeps every reading, at any moment."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.schema import CHANNELS
from sensorium.streaming import upsert


def arrivals(spark, value: float, day: int, t: tuple[int, int]) -> DataFrame:
    """Steps ``t`` of three series, all with one reading, that landed on one day."""
    ids = spark.range(3).select(F.col("id").alias("series_id"), F.explode(F.sequence(F.lit(t[0]), F.lit(t[1] - 1))).alias("t"))
    loaded = F.lit(f"2026-03-{day:02d}").cast("timestamp_ntz").alias("loaded_at")
    return ids.select("*", *[F.lit(value).alias(c) for c in CHANNELS], loaded)


def readings(spark, root: str) -> dict[tuple[int, int], float]:
    rows = upsert.read_steps(spark, f"{root}/steps").select("series_id", "t", "c0").collect()
    assert len(rows) == len({(r.series_id, r.t) for r in rows})
    return {(r.series_id, r.t): r.c0 for r in rows}


def test_merges_between_batches(spark, tmp_path, monkeypatch):
    root = str(tmp_path)

    def land(*batch) -> None:
        steps = arrivals(spark, *batch)
        steps.write.mode("append").parquet(f"{root}/landing")
        upsert.stream_steps(spark.readStream.schema(steps.schema).parquet(f"{root}/landing"), f"{root}/steps", f"{root}/ckpt").awaitTermination()

    land(1.0, 5, (0, 10))
    land(2.0, 6, (5, 15))
    before = readings(spark, root)
    assert upsert.compact_steps(spark, f"{root}/steps", stopped=True) and readings(spark, root) == before
    assert not upsert.compact_steps(spark, f"{root}/steps", stopped=True)

    land(3.0, 7, (0, 2))  # a correction
    land(4.0, 4, (0, 20))  # late: loses to all that was read before
    want = {(s, t): 3.0 if t < 2 else 1.0 if t < 5 else 2.0 if t < 15 else 4.0 for s in range(3) for t in range(20)}
    assert readings(spark, root) == want

    # A merge that stops before it is named in the log leaves its files unread.
    with monkeypatch.context() as m:
        m.setattr(upsert, "MERGE_LOG", "not a schema")
        m.setattr(upsert, "_merged", lambda *_: (-1, None))
        with pytest.raises(Exception):
            upsert.compact_steps(spark, f"{root}/steps", stopped=True)
    assert len(glob.glob(f"{root}/steps/_merged/steps-*")) == 2 and readings(spark, root) == want

    assert upsert.compact_steps(spark, f"{root}/steps") and readings(spark, root) == want  # all but the newest batch
    assert upsert.compact_steps(spark, f"{root}/steps", stopped=True) and readings(spark, root) == want
    newest = upsert._merged(spark, f"{root}/steps")[1]
    assert len(glob.glob(f"{newest}/**/*.parquet", recursive=True)) <= 3
