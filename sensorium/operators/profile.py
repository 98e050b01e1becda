"""Data-quality profiles of the step tables.

These reports size and explain the cleaning work: how many rows were copies
or corrections, whether steps are gap-free, which channels are missing, how
series lengths split into padding and subsampling work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.columns import nan_to_null
from sensorium.operators.features import channel_id
from sensorium.operators.ranking import int_bucket
from sensorium.schema import CHANNELS, SEQ_LENGTH

_UNB = Window.unboundedPreceding


def prior_max_by_t(per_t: DataFrame, value: str, shift: int = 12) -> DataFrame:
    """For each (series_id, t): the largest ``value`` over the series' smaller t (NULL if none).

    Bucketed by ``t >> shift`` so that no window holds a whole long series:
    the bucket maxima (at most 2**(31 - shift) per series) give the part
    before the bucket, a window inside the bucket gives the rest.
    """
    b = per_t.withColumn("_bkt", int_bucket("t", shift))
    bmax = b.groupBy("series_id", "_bkt").agg(F.max(value).alias("_bm"))
    before_bucket = bmax.select(
        "series_id",
        "_bkt",
        F.max("_bm").over(Window.partitionBy("series_id").orderBy("_bkt").rowsBetween(_UNB, -1)).alias("_pb"),
    )
    inside = Window.partitionBy("series_id", "_bkt").orderBy("t").rowsBetween(_UNB, -1)
    return (
        b.join(before_bucket, ["series_id", "_bkt"])
        .select("series_id", "t", F.greatest(F.col("_pb"), F.max(value).over(inside)).alias("prior_max"))
    )


def step_integrity(raw: DataFrame) -> DataFrame:
    """Per series of the raw steps: rows, steps, copies, corrected steps, t range, gaps, late rows.

    The raw steps are shuffled once: each distinct row is kept with the number
    of times it was delivered, and every count below is taken from that table
    (at most as large as the raw steps, smaller by the copies).  Rows without
    a series id or step are not steps; dropping them first keeps all uses of
    that table one plan, so the shuffle is shared.
    """
    keyed = raw.filter(F.col("series_id").isNotNull() & F.col("t").isNotNull())
    delivered = keyed.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_m"))
    per_t = delivered.groupBy("series_id", "t").agg(
        F.sum("_m").alias("rows_t"),
        F.count(F.lit(1)).alias("nd"),
        F.max("loaded_at").alias("mx"),
    )
    per_series = per_t.groupBy("series_id").agg(
        F.sum("rows_t").alias("rows"),
        F.count(F.lit(1)).alias("steps"),
        F.sum("nd").alias("distinct_rows"),
        F.sum((F.col("nd") > 1).cast("long")).alias("corrected"),
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
    )
    prior = prior_max_by_t(per_t.select("series_id", "t", "mx"), "mx")
    late = (
        delivered.select("series_id", "t", "loaded_at", "_m")
        .join(prior, ["series_id", "t"])
        .groupBy("series_id")
        .agg(F.sum(F.when(F.col("loaded_at") < F.col("prior_max"), F.col("_m"))).alias("late_rows"))
    )
    return (
        per_series.join(late, "series_id")
        .select(
            "series_id",
            F.col("rows").cast("bigint"),
            F.col("steps").cast("bigint"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("copies"),
            F.col("corrected").cast("bigint"),
            F.col("min_t").cast("int"),
            F.col("max_t").cast("int"),
            (F.col("steps") == F.col("max_t") - F.col("min_t") + 1).alias("gap_free"),
            F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        )
    )


def length_distribution(lengths: DataFrame, target: int = SEQ_LENGTH) -> DataFrame:
    """(collection, length, n_series, action) from per-series lengths."""
    action = (
        F.when(F.col("length") < target, F.lit("pad"))
        .when(F.col("length") == target, F.lit("keep"))
        .otherwise(F.lit("subsample"))
    )
    return lengths.groupBy("collection", "length").agg(F.count(F.lit(1)).alias("n_series")).select(
        "collection", F.col("length").cast("bigint"), F.col("n_series").cast("bigint"), action.alias("action")
    )


def channel_missing_profile(steps: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per (collection, channel): steps, missing, zero and infinite readings, all-missing series."""
    inf = [float("inf"), float("-inf")]
    per_series = steps.groupBy("collection", "series_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(c).alias(f"nn_{c}") for c in channels],
        *[F.sum((F.col(c) == 0).cast("long")).alias(f"z_{c}") for c in channels],
        *[F.sum(F.col(c).isin(inf).cast("long")).alias(f"i_{c}") for c in channels],
    )
    per_coll = per_series.groupBy("collection").agg(
        F.sum("n").alias("steps"),
        *[(F.sum("n") - F.sum(f"nn_{c}")).alias(f"missing_{c}") for c in channels],
        *[F.coalesce(F.sum(f"z_{c}"), F.lit(0)).alias(f"zero_{c}") for c in channels],
        *[F.coalesce(F.sum(f"i_{c}"), F.lit(0)).alias(f"infinite_{c}") for c in channels],
        *[F.sum((F.col(f"nn_{c}") == 0).cast("long")).alias(f"dead_{c}") for c in channels],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(channel_id(c)).alias("channel"),
                    F.col(f"missing_{c}").alias("missing"),
                    F.col(f"zero_{c}").alias("zero"),
                    F.col(f"infinite_{c}").alias("infinite"),
                    F.col(f"dead_{c}").alias("dead_series"),
                )
                for c in channels
            ]
        )
    ).alias("_r")
    return per_coll.select("collection", "steps", rows).select(
        "collection",
        F.col("_r.channel").alias("channel"),
        F.col("steps").cast("bigint"),
        *[F.col(f"_r.{x}").cast("bigint").alias(x) for x in ("missing", "zero", "infinite", "dead_series")],
    )


def distinct_values(steps: DataFrame, channel: str, total_steps: int) -> DataFrame:
    """(value, n, total_steps): how many steps hold each non-missing reading of ``channel``."""
    return (
        steps.select((F.col(channel) + F.lit(0.0)).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("value", F.col("n").cast("bigint"), F.lit(int(total_steps)).cast("bigint").alias("total_steps"))
    )


def approx_distinct_per_channel(steps: DataFrame, channels: Sequence[str] = CHANNELS, rsd: float = 0.01) -> DataFrame:
    """Per (collection, channel): HyperLogLog++ estimate of distinct readings (-0.0 = 0.0).

    Readings are unpivoted in-stream and one sketch is kept per (collection,
    channel): a sketch at 1% error is about 1,600 buffer words, so forty of
    them side by side would make one aggregation buffer too wide to generate
    code for.  Missing readings stay as NULL, which the sketch ignores, so a
    channel without readings still gets its row (0).
    """
    readings = steps.select(
        "collection",
        F.explode(
            F.array(*[F.struct(F.lit(channel_id(c)).alias("channel"), (F.col(c) + F.lit(0.0)).alias("v")) for c in channels])
        ).alias("_r"),
    )
    return (
        readings.groupBy("collection", F.col("_r.channel").alias("channel"))
        .agg(F.approx_count_distinct("_r.v", rsd).alias("d"))
        .select("collection", "channel", F.col("d").cast("bigint").alias("distinct"))
    )


def approx_nonzero_median(steps: DataFrame, channels: Sequence[str] = CHANNELS, accuracy: int = 10000) -> DataFrame:
    """Per (series_id, channel): a reading within 1/accuracy rank error of the non-zero median.

    ``percentile_approx`` keeps a bounded summary per group that merges map-side,
    so a very long series costs no more memory than a short one.
    """
    wide = steps.groupBy("series_id").agg(
        *[
            F.percentile_approx(F.when(F.col(c) != 0, F.col(c)), 0.5, accuracy).alias(f"m_{c}")
            for c in channels
        ]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(channel_id(c)).alias("channel"), F.col(f"m_{c}").alias("v")) for c in channels])
    ).alias("_r")
    return wide.select("series_id", rows).select(
        "series_id", F.col("_r.channel").alias("channel"), F.col("_r.v").alias("value")
    )


DRIFT_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
DRIFT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Smallest bin share used in the population stability index, so a bin that
# one collection leaves empty adds a large but finite term.
PSI_FLOOR = 1e-4


def _finite(c: str):
    col = F.col(c)
    return F.when(col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), col)


def drift_report(
    train: DataFrame, test: DataFrame, channels: Sequence[str] = CHANNELS, accuracy: int = 10000
) -> DataFrame:
    """Per channel: how far the test readings' distribution is from the training one.

    Two passes over the steps, both plain aggregations with map-side partial
    results.  The first takes, per collection and channel, the reading count,
    the missing count and approximate quantiles of finite readings
    (``percentile_approx``: mergeable summaries of bounded size, rank error
    about 1 / accuracy).  The training deciles become bin edges, inlined as
    literals (9 per channel).  The second pass counts the finite readings of
    each collection per (channel, bin), and gives the
    population stability index ``sum_k (q_k - p_k) ln(q_k / p_k)`` over bin
    shares p (training) and q (test), shares floored at 1e-4.  ``quantile_shift``
    is the mean absolute difference of the 5/25/50/75/95% quantiles over the
    training 5-95% range (1 where that range is 0).
    """
    channels = list(channels)
    both = train.select(F.lit("train").alias("collection"), *channels).unionByName(
        test.select(F.lit("test").alias("collection"), *channels)
    )
    probs = list(DRIFT_EDGES) + [p for p in DRIFT_QUANTILES if p not in DRIFT_EDGES]
    first = both.groupBy("collection").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(_finite(c)).alias(f"n_{c}") for c in channels],
        *[F.count(nan_to_null(c)).alias(f"p_{c}") for c in channels],
        *[F.percentile_approx(_finite(c), probs, accuracy).alias(f"q_{c}") for c in channels],
    ).collect()
    stats = {r["collection"]: r for r in first}
    if "train" not in stats:
        raise ValueError("no training steps")
    edges = {c: [float(v) for v in (stats["train"][f"q_{c}"] or [])[: len(DRIFT_EDGES)]] for c in channels}

    # Readings are unpivoted in-stream and binned against their channel's
    # edges with one array expression, then counted per (collection, channel,
    # bin) with map-side partial aggregation: the shuffle carries at most
    # 2 x 40 x 10 counts per task, and no generated method grows with the
    # number of channels times edges.
    n_bins = len(DRIFT_EDGES) + 1
    binned_channels = [c for c in channels if edges[c]]
    counts_schema = "collection string, channel int, bins array<bigint>"
    if binned_channels:
        readings = both.select(
            "collection",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(int(c[1:])).alias("channel"),
                            _finite(c).alias("v"),
                            F.array(*[F.lit(v) for v in edges[c]]).alias("edges"),
                        )
                        for c in binned_channels
                    ]
                )
            ).alias("_r"),
        ).select("collection", "_r.channel", "_r.v", "_r.edges")
        per_bin = (
            readings.filter(F.col("v").isNotNull())
            .select("collection", "channel", F.size(F.filter("edges", lambda e: F.col("v") > e)).alias("bin"))
            .groupBy("collection", "channel", "bin")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        long_counts = per_bin.groupBy("collection", "channel").agg(
            F.array(
                *[F.coalesce(F.sum(F.when(F.col("bin") == k, F.col("n"))), F.lit(0)).cast("long") for k in range(n_bins)]
            ).alias("bins")
        )
    else:
        long_counts = train.sparkSession.createDataFrame([], counts_schema)
    spark = train.sparkSession
    rows = []
    for c in channels:
        tr, te = stats["train"], stats.get("test")
        q_tr = tr[f"q_{c}"]
        q_te = te[f"q_{c}"] if te is not None else None
        rows.append(
            (
                int(c[1:]),
                int(tr["rows"]),
                int(te["rows"]) if te is not None else 0,
                int(tr[f"n_{c}"]),
                int(te[f"n_{c}"]) if te is not None else 0,
                int(tr[f"p_{c}"]),
                int(te[f"p_{c}"]) if te is not None else 0,
                [float(v) for v in edges[c]] if edges[c] else None,
                [float(q_tr[probs.index(p)]) for p in DRIFT_QUANTILES] if q_tr else None,
                [float(q_te[probs.index(p)]) for p in DRIFT_QUANTILES] if q_te else None,
            )
        )
    meta = spark.createDataFrame(
        rows,
        "channel int, train_rows bigint, test_rows bigint, train_finite bigint, test_finite bigint, "
        "train_present bigint, test_present bigint, "
        "edges array<double>, train_quantiles array<double>, test_quantiles array<double>",
    )
    shares = long_counts.groupBy("channel").agg(
        F.max(F.when(F.col("collection") == "train", F.col("bins"))).alias("train_bins"),
        F.max(F.when(F.col("collection") == "test", F.col("bins"))).alias("test_bins"),
    )

    def share(bins: str, k: int):
        total = F.aggregate(F.col(bins), F.lit(0).cast("long"), lambda a, x: a + x)
        return F.greatest(F.col(bins)[k] / total, F.lit(PSI_FLOOR))

    psi = None
    for k in range(n_bins):
        p, q = share("train_bins", k), share("test_bins", k)
        term = (q - p) * F.log(q / p)
        psi = term if psi is None else psi + term
    # A channel with edges but no finite readings in one collection has all
    # its bins empty there; a channel without edges has no bins at all.
    zeros = F.when(F.col("edges").isNotNull(), F.array_repeat(F.lit(0).cast("long"), n_bins))
    lo, hi = DRIFT_QUANTILES.index(0.05), DRIFT_QUANTILES.index(0.95)
    spread = F.col("train_quantiles")[hi] - F.col("train_quantiles")[lo]
    diffs = F.aggregate(
        F.zip_with("train_quantiles", "test_quantiles", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda a, x: a + x
    ) / F.lit(float(len(DRIFT_QUANTILES)))
    return meta.join(shares, "channel", "left").select(
        "channel",
        "train_rows",
        "test_rows",
        (F.lit(1.0) - F.col("train_present") / F.col("train_rows")).alias("train_missing_share"),
        (F.lit(1.0) - F.col("test_present") / F.col("test_rows")).alias("test_missing_share"),
        "edges",
        "train_quantiles",
        "test_quantiles",
        (diffs / F.when(spread > 0, spread).otherwise(F.lit(1.0))).alias("quantile_shift"),
        F.when((F.col("train_finite") > 0) & (F.col("test_finite") > 0) & F.col("edges").isNotNull(), psi).alias("psi"),
        F.coalesce("train_bins", zeros).alias("train_bins"),
        F.coalesce("test_bins", zeros).alias("test_bins"),
    )
