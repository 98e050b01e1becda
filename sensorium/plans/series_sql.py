"""Reference SQL (DuckDB) for the jobs of ``sensorium.plans.series``."""

from __future__ import annotations

from sensorium.plans.sql_text import (
    channel_list,
    clean_cte,
    fill,
    grid_cte,
    long_cte,
    per_channel_stat_sql,
)
from sensorium.schema import CHANNELS, TREE_CHANNEL_IDS

DEDUPE_TRAIN_STEPS_SQL = f"WITH {clean_cte('train_steps', loaded_at=True)} SELECT * FROM clean"

FILL_NON_FINITE_SQL = (
    f"WITH {clean_cte('train_steps')} SELECT series_id, t, "
    + ", ".join(f"{fill(c)} AS {c}" for c in CHANNELS)
    + " FROM clean"
)

SERIES_MODE_SQL = (
    f"WITH {clean_cte('train_steps')}, {long_cte('clean')}, "
    "cnt AS (SELECT series_id, channel, v + 0.0 AS v, count(*) AS n FROM long GROUP BY ALL), "
    "best AS (SELECT series_id, channel, v FROM (SELECT *, row_number() OVER "
    "(PARTITION BY series_id, channel ORDER BY n DESC, v ASC) AS rn FROM cnt) WHERE rn = 1), "
    f"{grid_cte('clean')} "
    "SELECT g.series_id, g.channel, b.v AS value FROM grid g LEFT JOIN best b USING (series_id, channel)"
)

SERIES_VARIANCE_SQL = per_channel_stat_sql("train_steps", "var_pop(v)")
SERIES_FIRST_SQL = per_channel_stat_sql("train_steps", "arg_min_null(v, t)").replace(
    "x.channel, x.v FROM", "x.channel, x.v, c.t FROM"
)
SERIES_LAST_SQL = per_channel_stat_sql("train_steps", "arg_max_null(v, t)").replace(
    "x.channel, x.v FROM", "x.channel, x.v, c.t FROM"
)
SERIES_NONZERO_MEAN_SQL = per_channel_stat_sql("train_steps", "avg(CASE WHEN v <> 0 THEN v END)")
SERIES_NONZERO_MEDIAN_SQL = per_channel_stat_sql("train_steps", "median(CASE WHEN v <> 0 THEN v END)")
SERIES_MAX_SQL = per_channel_stat_sql("train_steps", "max(v)")
SERIES_MISSING_COUNT_SQL = per_channel_stat_sql("train_steps", "(count(*) - count(v))").replace(
    "AS value FROM", "AS missing FROM"
)

SERIES_LENGTH_SQL = (
    f"WITH {clean_cte('train_steps', 'tr')}, {clean_cte('test_steps', 'te')} "
    "SELECT 'train' AS collection, series_id, count(*) AS length FROM tr GROUP BY series_id "
    "UNION ALL SELECT 'test', series_id, count(*) FROM te GROUP BY series_id"
)


def _features_sql(extended: bool) -> str:
    ids = TREE_CHANNEL_IDS
    both = (
        f"{clean_cte('train_steps', 'tr')}, {clean_cte('test_steps', 'te')}, "
        "clean AS (SELECT 'train' AS collection, * FROM tr UNION ALL SELECT 'test', * FROM te)"
    )
    long = (
        "long AS (SELECT collection, series_id, CAST(substr(ch, 2) AS INT) AS channel, v + 0.0 AS v FROM "
        f"(UNPIVOT (SELECT collection, series_id, t, {channel_list()} FROM clean) ON {channel_list()} "
        "INTO NAME ch VALUE v))"
    )
    modes = (
        "cnt AS (SELECT collection, series_id, channel, v, count(*) AS n FROM long GROUP BY ALL), "
        "best AS (SELECT collection, series_id, channel, v FROM (SELECT *, row_number() OVER "
        "(PARTITION BY collection, series_id, channel ORDER BY n DESC, v ASC) AS rn FROM cnt) WHERE rn = 1), "
        "modes AS (SELECT collection, series_id, "
        + ", ".join(f"max(v) FILTER (WHERE channel = {i}) AS m{i}" for i in ids)
        + " FROM best GROUP BY ALL)"
    )
    stats = [f"var_pop(c{i}) AS v{i}" for i in ids]
    stats += [f"arg_min_null(c{i}, t) AS f{i}" for i in ids]
    stats += [f"arg_max_null(c{i}, t) AS l{i}" for i in ids]
    if extended:
        stats += [f"avg(CASE WHEN c{i} <> 0 THEN c{i} END) AS nm{i}" for i in ids]
        stats += [f"median(CASE WHEN c{i} <> 0 THEN c{i} END) AS md{i}" for i in ids]
        stats += [f"max(c{i}) AS mx{i}" for i in ids]
        stats += [f"(count(*) - count(c{i}))::DOUBLE AS ms{i}" for i in ids]
    stats_cte = "stats AS (SELECT collection, series_id, count(*)::DOUBLE AS len, " + ", ".join(stats) + " FROM clean GROUP BY ALL)"
    slots = [f"m{i}" for i in ids] + [f"v{i}" for i in ids] + ["len"] + [f"f{i}" for i in ids] + [f"l{i}" for i in ids]
    if extended:
        for p in ("nm", "md", "mx", "ms"):
            slots += [f"{p}{i}" for i in ids]
    arr = "[" + ", ".join(fill(s) for s in slots) + "]"
    return (
        f"WITH {both}, {long}, {modes}, {stats_cte} "
        f"SELECT collection, series_id, {arr} AS features FROM stats LEFT JOIN modes USING (collection, series_id)"
    )


SERIES_FEATURES_SQL = _features_sql(extended=False)
EXTENDED_SERIES_FEATURES_SQL = _features_sql(extended=True)
