"""Building blocks for the DuckDB reference SQL of the jobs.

The reference SQL states what a job returns in plain SQL over the stored
tables (registered as views under their table names).  Tests run it in
DuckDB and compare the Spark result with it.
"""

from __future__ import annotations

from sensorium.schema import CHANNELS, MAX_DOUBLE, TREE_CHANNEL_IDS


def channel_list(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in CHANNELS)


def is_nan(c: str) -> str:
    """NaN test that also catches NaN bit patterns DuckDB's ``isnan`` misses."""
    return f"(isnan({c}) OR {c} = 'nan'::DOUBLE)"


def nan_null(c: str) -> str:
    return f"CASE WHEN {is_nan(c)} THEN NULL ELSE {c} END"


def fill(expr: str) -> str:
    return (
        f"CASE WHEN ({expr}) IS NULL OR {is_nan('(' + expr + ')')} THEN 0.0 "
        f"WHEN ({expr}) = 'infinity'::DOUBLE THEN {MAX_DOUBLE!r} "
        f"WHEN ({expr}) = '-infinity'::DOUBLE THEN -{MAX_DOUBLE!r} ELSE ({expr}) END"
    )


def clean_cte(table: str, name: str = "clean", loaded_at: bool = False) -> str:
    """CTE body: latest delivery per (series_id, t), NaN readings as NULL."""
    cols = ", ".join(f"{nan_null(c)} AS {c}" for c in CHANNELS)
    extra = ", loaded_at" if loaded_at else ""
    return (
        f"{name} AS (SELECT series_id, t, {cols}{extra} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY series_id, t ORDER BY loaded_at DESC) AS rn "
        f"FROM {table}) WHERE rn = 1)"
    )


def clean_labels_cte(name: str = "clean_labels") -> str:
    return (
        f"{name} AS (SELECT series_id, min(label)::INT AS label FROM series_labels GROUP BY series_id "
        "HAVING count(*) = count(label) AND min(label) = max(label) AND min(label) IN (0, 1))"
    )


def long_cte(source: str, name: str = "long") -> str:
    """Unpivot readings to (series_id, channel, v); missing readings are dropped."""
    return (
        f"{name} AS (SELECT series_id, CAST(substr(ch, 2) AS INT) AS channel, v FROM "
        f"(UNPIVOT {source} ON {channel_list()} INTO NAME ch VALUE v))"
    )


def grid_cte(source: str, name: str = "grid") -> str:
    return f"{name} AS (SELECT s.series_id, g.channel FROM (SELECT DISTINCT series_id FROM {source}) s, (SELECT range::INT AS channel FROM range(40)) g)"


def per_channel_stat_sql(table: str, agg: str) -> str:
    """One row per (series_id, channel) with ``agg`` (a template over ``v``) of the readings.

    ``v`` includes missing readings as NULL, so aggregates skip them.
    """
    long_all = ", ".join(f"({i}, {c})" for i, c in enumerate(CHANNELS))
    return (
        f"WITH {clean_cte(table)}, "
        f"long AS (SELECT c.series_id, x.channel, x.v FROM clean c, "
        f"LATERAL (VALUES {long_all}) AS x(channel, v)) "
        f"SELECT series_id, channel::INT AS channel, {agg} AS value FROM long GROUP BY series_id, channel"
    )


def tree_slots(prefix: str) -> list[str]:
    return [f"{prefix}{i}" for i in TREE_CHANNEL_IDS]
