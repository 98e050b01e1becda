"""Reference SQL (DuckDB) for the jobs of ``sensorium.plans.evaluation``.

AUC is stated by brute force over all (positive, negative) pairs.
"""

from __future__ import annotations

from sensorium.plans.sql_text import clean_labels_cte, is_nan

_ROWS = (
    f"WITH {clean_labels_cte()}, "
    "v AS (SELECT DISTINCT branch, round, series_id, score FROM val_scores "
    f"WHERE score IS NOT NULL AND NOT {is_nan('score')}), "
    "r AS (SELECT v.branch, v.round, v.series_id, v.score AS p, l.label::DOUBLE AS y, l.label "
    "FROM v JOIN clean_labels l USING (series_id)), "
    "g AS (SELECT branch, round, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives, "
    "count(*) FILTER (WHERE (p > 0.5)::INT = label) AS correct, "
    "count(*) FILTER (WHERE p > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND label = 0) AS fp, "
    "count(*) FILTER (WHERE p <= 0.5 AND label = 1) AS fn FROM r GROUP BY 1, 2), "
    "pairs AS (SELECT a.branch, a.round, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc "
    "FROM r a JOIN r b ON a.branch = b.branch AND a.round = b.round AND a.label = 1 AND b.label = 0 GROUP BY 1, 2) "
)


def _rnd(x: str) -> str:
    """Round half to even after clipping to [0, 1]."""
    return f"round_even(least(greatest({x}, 0.0), 1.0), 0)"


ROC_AUC_SQL = _ROWS + "SELECT g.branch, g.round, g.n, pairs.auc FROM g LEFT JOIN pairs USING (branch, round)"

ACCURACY_SQL = _ROWS + "SELECT branch, round, n, correct / n AS accuracy FROM g"

RECALL_SQL = _ROWS + "SELECT branch, round, n, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM g"

PRECISION_SQL = (
    _ROWS + "SELECT branch, round, n, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision FROM g"
)

_SMOOTH = (
    _ROWS
    + ", s AS (SELECT branch, round, count(*) AS n, "
    + f"sum({_rnd('y * p')}) AS tp, sum({_rnd('y')}) AS pos, sum({_rnd('p')}) AS pp FROM r GROUP BY 1, 2) "
)
_SMOOTH = _SMOOTH.replace("GROUP BY 1, 2) , s AS", "GROUP BY 1, 2), s AS")

SMOOTHED_RECALL_SQL = _SMOOTH + "SELECT branch, round, n, tp / (pos + 1e-7) AS recall FROM s"
SMOOTHED_PRECISION_SQL = _SMOOTH + "SELECT branch, round, n, tp / (pp + 1e-7) AS precision FROM s"
SMOOTHED_F1_SQL = (
    _SMOOTH
    + "SELECT branch, round, n, 2 * (tp / (pp + 1e-7)) * (tp / (pos + 1e-7)) / "
    "((tp / (pp + 1e-7)) + (tp / (pos + 1e-7)) + 1e-7) AS f1 FROM s"
)

_CLIP = "least(greatest(p, 1e-7), 1 - 1e-7)"

LOG_LOSS_SQL = (
    _ROWS + f"SELECT branch, round, count(*) AS n, -avg(y * ln({_CLIP}) + (1 - y) * ln(1 - {_CLIP})) AS log_loss "
    "FROM r GROUP BY 1, 2"
)

FOCAL_LOSS_SQL = (
    _ROWS + f"SELECT branch, round, count(*) AS n, "
    f"-coalesce(sum(0.25 * pow(1 - {_CLIP}, 2) * ln({_CLIP})) FILTER (WHERE label = 1), 0) "
    f"- coalesce(sum(0.75 * pow({_CLIP}, 2) * ln(1 - {_CLIP})) FILTER (WHERE label = 0), 0) AS focal "
    "FROM r GROUP BY 1, 2"
)

L1_L2_ERROR_SQL = _ROWS + "SELECT branch, round, count(*) AS n, avg(abs(p - y)) AS l1, avg((p - y) * (p - y)) AS l2 FROM r GROUP BY 1, 2"

ROUND_VALIDATION_REPORT_SQL = (
    _ROWS
    + "SELECT g.branch, g.round, g.n, g.positives, pairs.auc, correct / n AS accuracy, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision "
    "FROM g LEFT JOIN pairs USING (branch, round)"
)

_CURVE = (
    f"WITH {clean_labels_cte()}, curve AS (SELECT round, iteration, count(*) AS n, avg(abs(score - label)) AS l1, "
    "avg((score - label) * (score - label)) AS l2, "
    "-avg(label * ln(least(greatest(score, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7))) "
    "AS log_loss FROM staged_scores JOIN clean_labels USING (series_id) GROUP BY 1, 2) "
)

STAGED_VALIDATION_CURVE_SQL = _CURVE + "SELECT * FROM curve"

# Brute force: the best iteration as of m is the earliest j <= m holding the
# lowest value among iterations <= m.
SELECT_BEST_ITERATION_SQL = (
    _CURVE
    + ", walk AS (SELECT a.round, a.iteration, "
    "(SELECT min(b.iteration) FROM curve b WHERE b.round = a.round AND b.iteration <= a.iteration AND b.l1 = "
    "(SELECT min(c.l1) FROM curve c WHERE c.round = a.round AND c.iteration <= a.iteration)) AS best_l1, "
    "(SELECT min(b.iteration) FROM curve b WHERE b.round = a.round AND b.iteration <= a.iteration AND b.l2 = "
    "(SELECT min(c.l2) FROM curve c WHERE c.round = a.round AND c.iteration <= a.iteration)) AS best_l2 "
    "FROM curve a), "
    "t AS (SELECT *, iteration - best_l1 >= 30 AS t1, iteration - best_l2 >= 30 AS t2 FROM walk), "
    "s AS (SELECT round, coalesce(min(iteration) FILTER (WHERE t1 OR t2), max(iteration)) AS stop FROM t GROUP BY 1) "
    "SELECT t.round, t.best_l1, t.best_l2, s.stop, CASE WHEN t2 AND NOT t1 THEN best_l2 ELSE best_l1 END AS chosen "
    "FROM t JOIN s ON t.round = s.round AND t.iteration = s.stop"
)
