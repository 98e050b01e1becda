"""Reference SQL (DuckDB) for the jobs of ``sensorium.plans.scores``."""

from __future__ import annotations

from sensorium.plans.sql_text import clean_labels_cte, is_nan

_CLEAN = (
    "WITH s AS (SELECT DISTINCT branch, round, series_id, "
    f"CASE WHEN {is_nan('score')} THEN NULL ELSE score END AS score FROM test_scores) "
)

THRESHOLD_SCORES_SQL = (
    "SELECT DISTINCT branch, round, series_id, "
    f"CASE WHEN score IS NULL OR {is_nan('score')} THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS class "
    "FROM test_scores"
)

AVERAGE_ROUNDS_SQL = _CLEAN + "SELECT branch, series_id, count(score)::INT AS rounds, avg(score) AS score FROM s GROUP BY 1, 2"

_MEANS = (
    _CLEAN + ", m AS (SELECT series_id, avg(score) FILTER (WHERE branch = 'trees') AS tree, "
    "avg(score) FILTER (WHERE branch = 'network') AS network FROM s GROUP BY 1) "
)

BLEND_PREDICTIONS_SQL = _MEANS + "SELECT series_id, (tree + network) / 2 AS score FROM m"

ROUND_SCORE_SPREAD_SQL = (
    _CLEAN + "SELECT branch, series_id, count(*)::INT AS rounds, min(score) AS min_score, max(score) AS max_score, "
    "max(score) - min(score) AS range, stddev_pop(score) AS stddev FROM s WHERE score IS NOT NULL GROUP BY 1, 2"
)

BRANCH_AGREEMENT_SQL = (
    _MEANS + ", b AS (SELECT * FROM m WHERE tree IS NOT NULL AND network IS NOT NULL) "
    "SELECT count(*) AS n_series, avg(((tree > 0.5) = (network > 0.5))::INT::DOUBLE) AS agree_share, "
    "CASE WHEN count(*) >= 2 AND stddev_pop(tree) > 0 AND stddev_pop(network) > 0 THEN corr(tree, network) END "
    "AS correlation, avg(abs(tree - network)) AS mean_abs_diff FROM b"
)

EXPORT_PREDICTIONS_CSV_SQL = (
    _MEANS + "SELECT 'ml-output' AS file, series_id AS Id, tree AS Predicted FROM m "
    "UNION ALL SELECT 'dl-output', series_id, network FROM m "
    "UNION ALL SELECT 'output', series_id, (tree + network) / 2 FROM m"
)

# Negatives kept are min(N, max(0, ceil(P / cost) - 1)); the costs 0.8 and 0.85 are 4/5 and 17/20.
CALIBRATED_TEST_SCORES_SQL = (
    _CLEAN + f", {clean_labels_cte()}, "
    "k AS (SELECT count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n FROM clean_labels), "
    "b AS (SELECT 'trees' AS branch, least(n, greatest(0, (5 * p + 3) // 4 - 1)) / n::DOUBLE AS b FROM k WHERE p > 0 AND n > 0 "
    "UNION ALL SELECT 'network', least(n, greatest(0, (20 * p + 16) // 17 - 1)) / n::DOUBLE FROM k WHERE p > 0 AND n > 0) "
    "SELECT s.branch, s.round, s.series_id, s.score, "
    "CASE WHEN s.score BETWEEN 0 AND 1 THEN b.b * s.score / (b.b * s.score + 1 - s.score) END AS calibrated "
    "FROM s LEFT JOIN b ON s.branch = b.branch"
)

SUSPECT_LABELS_SQL = (
    f"WITH {clean_labels_cte()}, "
    f"v AS (SELECT DISTINCT branch, round, series_id, score FROM val_scores WHERE score IS NOT NULL AND NOT {is_nan('score')}), "
    "m AS (SELECT series_id, branch, avg(score) AS score FROM v GROUP BY 1, 2), "
    "r AS (SELECT m.series_id, l.label, avg(m.score) AS score FROM m JOIN clean_labels l ON m.series_id = l.series_id GROUP BY 1, 2), "
    "a AS (SELECT avg(score) FILTER (label = 1) AS m1, avg(score) FILTER (label = 0) AS m0 FROM r) "
    "SELECT r.*, coalesce(CASE WHEN label = 0 THEN score >= m1 ELSE score <= m0 END, false) AS suspect FROM r, a"
)
