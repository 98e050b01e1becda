"""Streaming upserts of arriving step rows, and feature vectors kept current.

Steps stream in (late and re-delivered chunks included).  The valid reading of
a step is the one with the latest ``loaded_at``, whenever it arrives.  Every
micro-batch is cleaned on its own and written to its own folder; readers take
the latest ``loaded_at`` per step over all folders (``read_steps``).  So the
stream keeps no state and drops no row for lateness.  A batch replayed after a
restart adds equal rows to its folder, which readers collapse; nothing that was
written is removed.  A table format with MERGE could take this role
where one is installed.

Within a batch, steps are partitioned by a hash of their series
(``bucket``).  ``stream_features`` recomputes the vectors of the series that a
micro-batch touched and reads only their buckets; ``read_features`` keeps each
series' newest vector.

``compact_steps`` merges the batches so far into few large files.  It removes
nothing: it writes a new folder and then names it in a log, and from then on
readers take that folder and only the batches after it.  One that stops halfway
is never named, so it changes nothing.  Batch folders that a merge covers may be
deleted when no reader that started before it is left.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorium.operators.features import series_features
from sensorium.schema import RAW_STEP_SCHEMA, TREE_CHANNELS
from sensorium.sources.steps import BLOCK_BITS, clean_steps

BATCH_COL = "batch_id"
#: Folders that the series of a batch are spread over; fixed for the life of a steps folder.
BUCKETS = 64
STORED = T.StructType(RAW_STEP_SCHEMA.fields + [T.StructField("bucket", T.IntegerType()), T.StructField(BATCH_COL, T.LongType())])

#: Merged files and their log lie here; Spark passes over folders with a leading underscore when it lists the batches.
MERGE_DIR = "_merged"
MERGE_LOG = "last_batch bigint, folder string"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("series_id"), F.lit(BUCKETS)).cast("int")


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={batch_id}")


def _write_steps(batch: DataFrame, steps_dir: str, batch_id: int) -> None:
    """Write the latest reading of every step of a micro-batch; one long series is spread over several files."""
    steps = clean_steps(batch, keep_loaded_at=True).withColumn("bucket", _bucket())
    steps = steps.repartition("bucket", F.shiftright("t", BLOCK_BITS))
    steps.write.mode("append").partitionBy("bucket").parquet(_batch_path(steps_dir, batch_id))


def _merged(spark: SparkSession, steps_dir: str) -> tuple[int, str | None]:
    """The last batch that the newest finished merge covers, and the folder of that merge."""
    try:
        newest = spark.read.schema(MERGE_LOG).json(os.path.join(steps_dir, MERGE_DIR, "log")).orderBy(F.desc("last_batch")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return (newest.last_batch, os.path.join(steps_dir, MERGE_DIR, newest.folder)) if newest else (-1, None)


def _stored_steps(spark: SparkSession, steps_dir: str) -> DataFrame:
    """Every stored row once: the newest merge and the batches after it."""
    last, folder = _merged(spark, steps_dir)
    rows = spark.read.schema(STORED).parquet(steps_dir).filter(F.col(BATCH_COL) > last)
    if folder is None:
        return rows
    merged = spark.read.schema(T.StructType([f for f in STORED.fields if f.name != BATCH_COL])).parquet(folder)
    return rows.unionByName(merged.withColumn(BATCH_COL, F.lit(last).cast("bigint")))


def read_steps(spark: SparkSession, steps_dir: str, buckets: list[int] | None = None) -> DataFrame:
    """The upserted steps: for each (series_id, t) the newest reading over all batches."""
    raw = _stored_steps(spark, steps_dir)
    if buckets is not None:
        raw = raw.filter(F.col("bucket").isin(buckets))
    return clean_steps(raw, keep_loaded_at=True)


def compact_steps(spark: SparkSession, steps_dir: str, stopped: bool = False, rows_per_file: int = 2_000_000) -> bool:
    """Merge the batches so far into files of about ``rows_per_file`` steps; false if there was nothing to merge.

    The newest batch may still be being written, so it is left for the next time.
    Pass ``stopped`` to include it when the stream has ended without an error.
    Run one merge at a time; the stream may go on meanwhile.
    """
    done, _ = _merged(spark, steps_dir)
    newest = spark.read.schema(STORED).parquet(steps_dir).filter(F.col(BATCH_COL) > done).agg(F.max(BATCH_COL)).first()[0]
    last = done if newest is None else newest if stopped else newest - 1
    if last <= done:
        return False
    stored = _stored_steps(spark, steps_dir).filter(F.col(BATCH_COL) <= last)
    # Each bucket is cut into slots by series and block, one file each.
    slots = stored.count() // (rows_per_file * BUCKETS) + 1
    slot = F.pmod(F.xxhash64("series_id", F.shiftright("t", BLOCK_BITS)), F.lit(slots))
    steps = clean_steps(stored, keep_loaded_at=True).withColumn("bucket", _bucket()).repartition(BUCKETS * slots, "bucket", slot)
    folder = f"steps-{uuid.uuid4().hex}"
    steps.write.partitionBy("bucket").parquet(os.path.join(steps_dir, MERGE_DIR, folder))
    entry = spark.createDataFrame([(last, folder)], MERGE_LOG).coalesce(1)
    entry.write.mode("append").json(os.path.join(steps_dir, MERGE_DIR, "log"))
    return True


def _start(stream: DataFrame, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(write).start()


def stream_steps(stream: DataFrame, steps_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the upsert of a step stream into ``steps_dir``."""
    return _start(stream, lambda batch, batch_id: _write_steps(batch, steps_dir, batch_id), checkpoint, trigger)


def read_features(spark: SparkSession, features_dir: str) -> DataFrame:
    """The current feature vector of each series: the one of its newest batch."""
    raw = spark.read.parquet(features_dir)
    return raw.groupBy("series_id").agg(F.max_by("features", BATCH_COL).alias("features"))


def stream_features(
    stream: DataFrame, steps_dir: str, features_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert steps as in ``stream_steps`` and refresh the vectors of touched series each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_steps(batch, steps_dir, batch_id)
        touched = spark.read.schema(STORED).parquet(_batch_path(steps_dir, batch_id)).select("series_id", "bucket").distinct()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        current = read_steps(spark, steps_dir, buckets).join(touched, "series_id", "left_semi")
        feats = series_features(current.select("series_id", "t", *TREE_CHANNELS), TREE_CHANNELS)
        feats.write.mode("append").parquet(_batch_path(features_dir, batch_id))

    return _start(stream, write, checkpoint, trigger)
