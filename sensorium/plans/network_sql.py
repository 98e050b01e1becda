"""Reference SQL (DuckDB) for the statistics jobs of ``sensorium.plans.network``."""

from __future__ import annotations

from sensorium.plans.sql_text import clean_cte, clean_labels_cte, fill
from sensorium.schema import CHANNELS, MAX_DOUBLE

_TRAIN = (
    f"WITH {clean_labels_cte()}, {clean_cte('train_steps')}, "
    "f AS (SELECT * FROM clean WHERE series_id IN (SELECT series_id FROM clean_labels)) "
)


def _sizes(c: str) -> tuple[str, str]:
    """Mean and variance of a filled channel; infinities are counted, since the sum of their fill overflows."""
    high, low = f"count(*) FILTER ({c} = 'infinity'::DOUBLE)", f"count(*) FILTER ({c} = '-infinity'::DOUBLE)"
    small = f"CASE WHEN {c} IS NULL OR isinf({c}) THEN 0.0 ELSE {c} END"
    return (
        f"avg({small}) + {MAX_DOUBLE!r} * (({high} - {low}) / count(*)::DOUBLE)",
        f"CASE WHEN {high} + {low} > 0 THEN 'infinity'::DOUBLE ELSE var_pop({small}) END",
    )


CHANNEL_NORMALIZATION_STATS_SQL = _TRAIN + " UNION ALL ".join(
    "SELECT {} AS channel, count(*) AS n, {} AS mean, {} AS var FROM f".format(i, *_sizes(c)) for i, c in enumerate(CHANNELS)
)

STANDARDIZE_CHANNELS_SQL = (
    _TRAIN
    + ", s AS (SELECT "
    + ", ".join("{1} AS m{0}, {2} AS v{0}".format(i, *_sizes(c)) for i, c in enumerate(CHANNELS))
    + " FROM f), "
    + clean_cte("test_steps", "te")
    + " SELECT te.series_id, te.t, "
    + ", ".join(
        f"CASE WHEN isinf(s.v{i}) THEN 0.0 ELSE ({fill('te.' + c)} - s.m{i}) / sqrt(s.v{i} + 0.001) END AS {c}"
        for i, c in enumerate(CHANNELS)
    )
    + " FROM te, s"
)
