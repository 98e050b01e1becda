"""Validation of the delivered label file.

An id is trusted when all of its rows hold one same non-NULL label that is 0
or 1; exact repeats are harmless.  Everything else is quarantined with a
reason: ``conflict`` when the id holds both 0 and 1, else ``invalid``.
One aggregation per id gives both the trusted labels and the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.operators.quantiles import exact_quantiles

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def validate_label_frame(labels: DataFrame, id_col: str = "series_id", label_col: str = "label") -> DataFrame:
    """Check columns and types of a label table; return it as (series_id BIGINT, label INT)."""
    fields = {f.name: f.dataType for f in labels.schema.fields}
    for name in (id_col, label_col):
        if name not in fields:
            raise ValueError(f"label table lacks column {name!r}; has {sorted(fields)}")
        if not isinstance(fields[name], _INTEGRAL):
            raise ValueError(f"label column {name!r} must be integral, got {fields[name].simpleString()}")
    return labels.select(
        F.col(id_col).cast("bigint").alias("series_id"), F.col(label_col).cast("int").alias("label")
    )


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a label CSV with header ``Id,label``; a wrong header or type fails the read."""
    schema = T.StructType([T.StructField("Id", T.LongType()), T.StructField("label", T.IntegerType())])
    df = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return validate_label_frame(df, id_col="Id")


def label_summary(labels: DataFrame) -> DataFrame:
    """Per id: row count, NULL count, smallest and largest label, and 0/1 presence."""
    return labels.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("label").alias("non_null"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.max((F.col("label") == 0).cast("int")).alias("has0"),
        F.max((F.col("label") == 1).cast("int")).alias("has1"),
    )


def _trusted(summary: DataFrame):
    return (
        (F.col("non_null") == F.col("rows"))
        & (F.col("lo") == F.col("hi"))
        & F.col("lo").isin(0, 1)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """One trusted label per id: (series_id, label)."""
    s = label_summary(validate_label_frame(labels))
    return s.filter(_trusted(s)).select("series_id", F.col("lo").cast("int").alias("label"))


def label_rejects(labels: DataFrame) -> DataFrame:
    """Ids that cannot be trusted: (series_id, reason, rows)."""
    s = label_summary(validate_label_frame(labels))
    reason = F.when((F.col("has0") == 1) & (F.col("has1") == 1), F.lit("conflict")).otherwise(F.lit("invalid"))
    return s.filter(~F.coalesce(_trusted(s), F.lit(False))).select(
        "series_id", reason.alias("reason"), F.col("rows").cast("bigint").alias("rows")
    )


def count_positives(labels: DataFrame) -> DataFrame:
    """One row: positives, negatives and total trusted ids (the undersampling budget)."""
    clean = clean_labels(labels)
    return clean.agg(
        F.coalesce(F.sum((F.col("label") == 1).cast("long")), F.lit(0)).alias("positives"),
        F.coalesce(F.sum((F.col("label") == 0).cast("long")), F.lit(0)).alias("negatives"),
        F.count(F.lit(1)).alias("total"),
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles and max.

    The columns are unpivoted to (column, value) so that one aggregation
    serves all of them; quartiles are exact and spread over tasks.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_r")
    ).select("_r.column", "_r.value")
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, ["column"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return moments.join(quarts, "column", "left").select(
        "column", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )
