"""Names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

N_CHANNELS = 40
CHANNELS: list[str] = [f"c{i}" for i in range(N_CHANNELS)]

# Channels the tree models skip (by position): 4, 10 and 25.
TREE_SKIPPED_CHANNELS = (4, 10, 25)
TREE_CHANNEL_IDS: list[int] = [i for i in range(N_CHANNELS) if i not in TREE_SKIPPED_CHANNELS]
TREE_CHANNELS: list[str] = [f"c{i}" for i in TREE_CHANNEL_IDS]

# Largest finite double: the value +inf is clamped to when readings are filled.
MAX_DOUBLE = 1.7976931348623157e308

# Fixed length of the sequence models: head, random middle and tail.
SEQ_LENGTH = 120
SEQ_HEAD = 20
SEQ_MIDDLE = 80
SEQ_TAIL = 20

STEP_SCHEMA = T.StructType(
    [T.StructField("series_id", T.LongType()), T.StructField("t", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
)

RAW_STEP_SCHEMA = T.StructType(
    STEP_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())]
)

LABEL_SCHEMA = T.StructType(
    [T.StructField("series_id", T.LongType()), T.StructField("label", T.IntegerType())]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("branch", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)

PREDICTION_CSV_SCHEMA = T.StructType(
    [T.StructField("Id", T.LongType()), T.StructField("Predicted", T.DoubleType())]
)
