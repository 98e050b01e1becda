"""Reference SQL (DuckDB) for the jobs of ``sensorium.plans.labels``."""

from __future__ import annotations

from sensorium.plans.sql_text import clean_labels_cte

INGEST_LABELS_SQL = f"WITH {clean_labels_cte()} SELECT series_id, label FROM clean_labels"

LABEL_REJECTS_SQL = (
    "SELECT series_id, CASE WHEN bool_or(label = 0) AND bool_or(label = 1) THEN 'conflict' ELSE 'invalid' END AS reason, "
    "count(*) AS rows FROM series_labels GROUP BY series_id "
    "HAVING NOT (count(*) = count(label) AND min(label) = max(label) AND min(label) IN (0, 1)) "
    "OR min(label) IS NULL"
)

COUNT_POSITIVES_SQL = (
    f"WITH {clean_labels_cte()} SELECT count(*) FILTER (WHERE label = 1) AS positives, "
    "count(*) FILTER (WHERE label = 0) AS negatives, count(*) AS total FROM clean_labels"
)

DESCRIBE_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM series_labels"
    for c in ("series_id", "label")
)

LABELS_WITHOUT_SERIES_SQL = (
    f"WITH {clean_labels_cte()} SELECT series_id, label FROM clean_labels "
    "WHERE series_id NOT IN (SELECT DISTINCT series_id FROM train_steps)"
)

SERIES_WITHOUT_LABELS_SQL = (
    f"WITH {clean_labels_cte()}, s AS (SELECT series_id, count(DISTINCT t) AS steps FROM train_steps GROUP BY 1) "
    "SELECT series_id, steps, CASE WHEN series_id IN (SELECT series_id FROM series_labels) THEN 'rejected' "
    "ELSE 'unlabelled' END AS reason FROM s WHERE series_id NOT IN (SELECT series_id FROM clean_labels)"
)
