"""Per-series statistics and the summary feature vector of the tree models.

Input is clean steps (one row per ``(series_id, t)``, NULL = missing, plus an
optional ``collection`` column).  Statistics:

* mode - most frequent reading, zeros included, -0.0 merged into 0.0, ties to
  the smallest value, NULL when all readings are missing;
* population variance of the readings (NaN when an infinity occurs);
* length - number of steps;
* first / last reading, by ``t``, even when missing;
* opt-in: mean and median of the non-zero readings, maximum, missing count.

Scale notes.  Feature vectors and medians come from ``series_statistics``: the
steps of an ordinary series lie together, so a task summarizes it where it is
(see :mod:`sensorium.operators.series_runs`).  A very long series is spread over
tasks.  Its statistics are hash aggregations with map-side partial aggregation;
its modes come from value counts per ``(series, channel, value)`` instead of
Spark's ``mode`` aggregate, whose buffer holds every distinct value of a group in
one task, and its medians are an exact rank selection over the same counts, with
running counts spread by range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.columns import fill_non_finite_array, zero_as_missing
from sensorium.operators.ranking import range_running_sums
from sensorium.operators.series_runs import summarize
from sensorium.schema import CHANNELS, TREE_CHANNELS
from sensorium.session import cut_lineage


#: Up to this many series are looked up by literal ids, which reach the scan.
FEW_SERIES = 1000


def channel_id(name: str) -> int:
    return int(name[1:])


def _keys(df: DataFrame) -> list[str]:
    return ["collection", "series_id"] if "collection" in df.columns else ["series_id"]


def long_readings(steps: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Unpivot readings to (keys..., channel INT, value), dropping missing ones."""
    keys = _keys(steps)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(channel_id(c)).alias("channel"), F.col(c).alias("value")) for c in channels])
    ).alias("_p")
    return (
        steps.select(*keys, pairs)
        .select(*keys, "_p.channel", "_p.value")
        .filter(F.col("value").isNotNull())
    )


def value_counts(steps: DataFrame, channels: Sequence[str]) -> DataFrame:
    """(keys..., channel, value, n): how many steps hold each reading; -0.0 counts as 0.0."""
    keys = _keys(steps)
    long = long_readings(steps, channels).withColumn("value", F.col("value") + F.lit(0.0))
    return long.groupBy(*keys, "channel", "value").agg(F.count(F.lit(1)).alias("n"))


def ranked_counts(steps: DataFrame, channels: Sequence[str]) -> DataFrame:
    """``value_counts`` with ``cum``, the non-zero readings up to each value.

    The sorted counts are stored once; modes, totals and medians all come from
    them, so the steps are counted a single time.
    """
    counts = value_counts(steps, channels)
    return range_running_sums(counts, [*_keys(steps), "channel"], ["value"], weights={"cum": _nonzero_count()})


def _nonzero_count() -> Column:
    return F.when(F.col("value") != F.lit(0.0), F.col("n")).otherwise(F.lit(0).cast("long"))


def modes_long(counts: DataFrame) -> DataFrame:
    """(keys..., channel, mode) from value counts, for channels with at least one reading."""
    return counts.groupBy(*_keys(counts), "channel").agg(F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("mode"))


def _channel_grid(steps: DataFrame, channels: Sequence[str]) -> DataFrame:
    keys = _keys(steps)
    ids = F.array(*[F.lit(channel_id(c)) for c in channels])
    return steps.select(*keys).distinct().select(*keys, F.explode(ids).alias("channel"))


def series_mode(steps: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """(keys..., channel, value) for every series and channel; NULL when all missing."""
    keys = _keys(steps)
    modes = modes_long(value_counts(steps, channels))
    return (
        _channel_grid(steps, channels)
        .join(modes, [*keys, "channel"], "left")
        .select(*keys, "channel", F.col("mode").alias("value"))
    )


# Aggregate builders, one Column per channel.  They share one groupBy.
def agg_variance(c: str) -> Column:
    return F.var_pop(c)


def agg_first(c: str) -> Column:
    return F.min_by(c, "t")


def agg_last(c: str) -> Column:
    return F.max_by(c, "t")


def agg_nonzero_mean(c: str) -> Column:
    return F.avg(zero_as_missing(c))


def agg_max(c: str) -> Column:
    return F.max(c)


def agg_missing(c: str) -> Column:
    return (F.count(F.lit(1)) - F.count(c)).cast("bigint")


STAT_BUILDERS = {
    "variance": agg_variance,
    "first": agg_first,
    "last": agg_last,
    "nonzero_mean": agg_nonzero_mean,
    "max": agg_max,
    "missing": agg_missing,
}


def wide_stats(steps: DataFrame, stats: Sequence[str], channels: Sequence[str], with_length: bool = False) -> DataFrame:
    """One row per series: ``{stat}_{channel}`` columns from a single aggregation."""
    keys = _keys(steps)
    aggs = [STAT_BUILDERS[s](c).alias(f"{s}_{c}") for s in stats for c in channels]
    if with_length:
        aggs.append(F.count(F.lit(1)).alias("length"))
    return steps.groupBy(*keys).agg(*aggs)


def to_long(wide: DataFrame, stat: str, channels: Sequence[str], value_name: str = "value") -> DataFrame:
    """Unpivot ``{stat}_{channel}`` columns to (keys..., channel, value)."""
    keys = _keys(wide)
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(channel_id(c)).alias("channel"), F.col(f"{stat}_{c}").alias("v")) for c in channels]
        )
    ).alias("_p")
    return wide.select(*keys, pairs).select(*keys, "_p.channel", F.col("_p.v").alias(value_name))


def series_stat(steps: DataFrame, stat: str, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """(keys..., channel, value) of one per-channel statistic for every series."""
    return to_long(wide_stats(steps, [stat], channels), stat, channels)


def series_length(steps: DataFrame) -> DataFrame:
    keys = _keys(steps)
    return steps.groupBy(*keys).agg(F.count(F.lit(1)).alias("length"))


# --- median -----------------------------------------------------------------


def nonzero_medians(ranked: DataFrame) -> DataFrame:
    """(keys..., channel, value): exact medians of non-zero readings from ``ranked_counts``, spread over tasks.

    Only the rows that hold the middle ranks are kept; an even count gives the
    mean of the two middle values.
    """
    keys = _keys(ranked)
    totals = ranked.groupBy(*keys, "channel").agg(F.sum(_nonzero_count()).alias("total"))
    j = ranked.where(F.col("value") != F.lit(0.0)).join(totals, [*keys, "channel"])
    lo_rank = F.floor((F.col("total") - 1) / 2)  # 0-based middle ranks
    hi_rank = F.ceil((F.col("total") - 1) / 2)
    start = F.col("cum") - F.col("n")  # 0-based rank of the first copy of value

    def holds(r: Column) -> Column:
        return (start <= r) & (r < F.col("cum"))

    picked = j.filter(holds(lo_rank) | holds(hi_rank)).select(
        *keys,
        "channel",
        F.when(holds(lo_rank), F.col("value")).alias("lo"),
        F.when(holds(hi_rank), F.col("value")).alias("hi"),
    )
    return picked.groupBy(*keys, "channel").agg(((F.max("lo") + F.max("hi")) / 2).alias("value"))


def series_nonzero_median(steps: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """(keys..., channel, value): median of the non-zero readings; NULL when none."""
    ids = F.array(*[F.lit(channel_id(c)) for c in channels])
    medians = F.explode(F.arrays_zip(ids.alias("channel"), F.col("nonzero_median").alias("value"))).alias("_p")
    keys = _keys(steps)
    return series_statistics(steps, ["nonzero_median"], channels).select(*keys, medians).select(*keys, "_p.channel", "_p.value")


# --- all statistics of a series -----------------------------------------------


def spread_statistics(steps: DataFrame, stats: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """``series_statistics`` by aggregations alone, which spread a long series over tasks."""
    keys = _keys(steps)
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(channel_id(c)).alias("channel"), F.col(c).alias("value")) for i, c in enumerate(channels)]))
    long = steps.select(*keys, "t", pairs.alias("_p")).select(*keys, "t", "_p.*")
    aggs = [STAT_BUILDERS[s]("value").cast("double").alias(s) for s in stats if s in STAT_BUILDERS]
    table = long.groupBy(*keys, "slot", "channel").agg(F.count(F.lit(1)).alias("length"), *aggs)
    if "nonzero_median" in stats:
        counts = ranked_counts(steps, channels)
        table = table.join(nonzero_medians(counts).withColumnRenamed("value", "nonzero_median"), [*keys, "channel"], "left")
    elif "mode" in stats:
        counts = value_counts(steps, channels)
    if "mode" in stats:
        table = table.join(modes_long(counts), [*keys, "channel"], "left")
    by_slot = F.array_sort(F.collect_list(F.struct("slot", *stats))).alias("_rows")
    return table.groupBy(*keys).agg(F.max("length").alias("length"), by_slot).select(*keys, "length", *[F.col(f"_rows.{s}").alias(s) for s in stats])


def series_statistics(steps: DataFrame, stats: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """(keys..., length, an array by channel of each of ``stats``), one row per series.

    A series whose steps lie together is summarized where they are.  Only the
    others, such as very long ones, are aggregated across tasks.
    """
    keys = _keys(steps)
    kinds = steps.select(*keys).schema.simpleString()[len("struct<") : -1].replace(":", " ")
    schema = ", ".join([kinds, "length bigint", *[f"{s} array<double>" for s in stats]])
    runs = cut_lineage(steps.select(*keys, "t", *channels).mapInArrow(summarize(keys, channels, stats), schema))
    split = cut_lineage(runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("runs")).where("runs > 1").select(*keys))
    ids = [r["series_id"] for r in split.select("series_id").distinct().limit(FEW_SERIES + 1).collect()]
    if not ids:
        return runs
    # A split series has thousands of steps as a rule, so their ids are few.
    if len(ids) <= FEW_SERIES:
        # Drops the other series before the steps are cleaned again, which a join would do only after it.
        steps = steps.where(F.col("series_id").isin(ids))
    rest = cut_lineage(steps.select(*keys, "t", *channels).join(F.broadcast(split), keys, "left_semi"))
    return runs.join(F.broadcast(split), keys, "left_anti").unionByName(spread_statistics(rest, stats, channels))


# --- feature vectors ----------------------------------------------------------


def series_features(
    steps: DataFrame,
    channels: Sequence[str] = TREE_CHANNELS,
    extended: bool = False,
) -> DataFrame:
    """(keys..., features ARRAY<DOUBLE>): modes, variances, length, first and last readings.

    With ``extended`` four more blocks follow: non-zero mean, non-zero median,
    maximum and missing count.  Every slot is filled: missing -> 0,
    +/-inf -> +/- largest double; a missing first reading stays 0.
    """
    before, after = ["mode", "variance"], ["first", "last"]
    if extended:
        after += ["nonzero_mean", "nonzero_median", "max", "missing"]
    found = series_statistics(steps, before + after, channels)
    slots = F.concat(*before, F.array(F.col("length").cast("double")), *after)
    return found.select(*_keys(steps), fill_non_finite_array(slots).alias("features"))


def feature_length(n_channels: int, extended: bool = False) -> int:
    return (8 if extended else 4) * n_channels + 1


def feature_names(channels: Sequence[str] = TREE_CHANNELS, extended: bool = False) -> list[str]:
    """The name of every slot of ``series_features``, such as ``mode_c5`` or ``length``."""
    blocks = [f"{s}_{c}" for s in ("mode", "variance") for c in channels], [f"{s}_{c}" for s in ("first", "last") for c in channels]
    more = ("nonzero_mean", "nonzero_median", "max", "missing_count") if extended else ()
    return [*blocks[0], "length", *blocks[1], *(f"{s}_{c}" for s in more for c in channels)]
