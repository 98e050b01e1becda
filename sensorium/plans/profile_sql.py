"""Reference SQL (DuckDB) for the jobs of ``sensorium.plans.profile``."""

from __future__ import annotations

from sensorium.plans.sql_text import channel_list, clean_cte
from sensorium.schema import CHANNELS

STEP_INTEGRITY_REPORT_SQL = (
    "WITH r AS (SELECT series_id, count(*) AS rows, count(DISTINCT t) AS steps, min(t) AS min_t, max(t) AS max_t "
    "FROM train_steps GROUP BY 1), "
    f"d AS (SELECT DISTINCT series_id, t, {channel_list()}, loaded_at FROM train_steps), "
    "dt AS (SELECT series_id, t, count(*) AS nd FROM d GROUP BY 1, 2), "
    "ds AS (SELECT series_id, sum(nd) AS distinct_rows, count(*) FILTER (WHERE nd > 1) AS corrected FROM dt GROUP BY 1), "
    "late AS (SELECT a.series_id, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM train_steps b WHERE b.series_id = a.series_id "
    "AND b.t < a.t AND b.loaded_at > a.loaded_at)) AS late_rows FROM train_steps a GROUP BY 1) "
    "SELECT r.series_id, r.rows, r.steps, (r.rows - ds.distinct_rows)::BIGINT AS copies, ds.corrected, r.min_t, r.max_t, "
    "(r.steps = r.max_t - r.min_t + 1) AS gap_free, late.late_rows "
    "FROM r JOIN ds USING (series_id) JOIN late USING (series_id)"
)

LENGTH_DISTRIBUTION_SQL = (
    "WITH l AS (SELECT 'train' AS collection, series_id, count(DISTINCT t) AS length FROM train_steps GROUP BY 2 "
    "UNION ALL SELECT 'test', series_id, count(DISTINCT t) FROM test_steps GROUP BY 2) "
    "SELECT collection, length, count(*) AS n_series, CASE WHEN length < 120 THEN 'pad' WHEN length = 120 THEN 'keep' "
    "ELSE 'subsample' END AS action FROM l GROUP BY 1, 2"
)


def _missing_profile() -> str:
    parts = []
    for i, c in enumerate(CHANNELS):
        parts.append(
            f"SELECT collection, {i} AS channel, count(*) AS steps, count(*) - count({c}) AS missing, "
            f"count(*) FILTER (WHERE {c} = 0) AS zero, "
            f"count(*) FILTER (WHERE {c} IN ('infinity'::DOUBLE, '-infinity'::DOUBLE)) AS infinite, "
            f"(SELECT count(*) FROM (SELECT series_id FROM clean x WHERE x.collection = o.collection "
            f"GROUP BY series_id HAVING count({c}) = 0)) AS dead_series FROM clean o GROUP BY collection"
        )
    return (
        f"WITH {clean_cte('train_steps', 'tr')}, {clean_cte('test_steps', 'te')}, "
        "clean AS (SELECT 'train' AS collection, * FROM tr UNION ALL SELECT 'test', * FROM te) "
        + " UNION ALL ".join(parts)
    )


CHANNEL_MISSING_PROFILE_SQL = _missing_profile()

CHANNEL_DISTINCT_VALUES_SQL = (
    f"WITH {clean_cte('test_steps')} SELECT c0 + 0.0 AS value, count(*) AS n, "
    "(SELECT count(*) FROM clean) AS total_steps FROM clean WHERE c0 IS NOT NULL GROUP BY 1"
)


def _exact_distinct() -> str:
    parts = [
        f"SELECT collection, {i} AS channel, count(DISTINCT {c} + 0.0) AS \"distinct\" FROM clean GROUP BY collection"
        for i, c in enumerate(CHANNELS)
    ]
    return (
        f"WITH {clean_cte('train_steps', 'tr')}, {clean_cte('test_steps', 'te')}, "
        "clean AS (SELECT 'train' AS collection, * FROM tr UNION ALL SELECT 'test', * FROM te) "
        + " UNION ALL ".join(parts)
    )


# Exact counts; the approximate job must stay within 5% of them.
EXACT_CHANNEL_DISTINCT_COUNT_SQL = _exact_distinct()
