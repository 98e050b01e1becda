"""Exact interpolated quantiles per group, spread over tasks.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
which does not hold for a group of a billion values (a whole column, one
very long recording).  Here values are counted per ``(group, value)``
(partial aggregation), running counts come from ``range_running_sums`` and
only the rows holding the wanted ranks are kept.

Quantile ``p`` of ``n`` values sits at 0-based position ``p * (n - 1)``;
between two order statistics it is interpolated linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.operators.ranking import range_running_sums


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """(group..., one column per name in ``probs``); groups without values are absent."""
    group_cols = list(group_cols)
    counts = (
        df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*group_cols, "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cum = range_running_sums(counts, group_cols, ["_v"], weights={"_cum": F.col("_n")}, partitions=partitions)
    totals = cum.groupBy(*group_cols).agg(F.sum("_n").alias("_total"))  # from the stored counts
    j = cum.join(totals, group_cols)
    start = F.col("_cum") - F.col("_n")

    def holds(r: Column) -> Column:
        return (start <= r) & (r < F.col("_cum"))

    picks, wanted = [], []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        wanted += [holds(lo), holds(hi)]
        picks += [
            F.max(F.when(holds(lo), F.col("_v"))).alias(f"_lo_{name}"),
            F.max(F.when(holds(hi), F.col("_v"))).alias(f"_hi_{name}"),
            F.max(pos - lo).alias(f"_fr_{name}"),
        ]
    cond = wanted[0]
    for w in wanted[1:]:
        cond = cond | w
    agg = j.filter(cond).groupBy(*group_cols).agg(*picks)
    outs = []
    for name in probs:
        lo, hi, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        outs.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return agg.select(*group_cols, *outs)
