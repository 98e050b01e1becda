"""Reference SQL (DuckDB) for the deterministic jobs of ``sensorium.plans.sequence``."""

from __future__ import annotations

from sensorium.plans.sql_text import channel_list, clean_cte
from sensorium.schema import CHANNELS

PAD_SHORT_SERIES_SQL = (
    f"WITH {clean_cte('test_steps')}, "
    "p AS (SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY t) - 1)::INT AS pos, "
    "count(*) OVER (PARTITION BY series_id) AS len FROM clean) "
    f"SELECT series_id, pos AS t, {channel_list()}, false AS padded FROM p "
    "UNION ALL SELECT series_id, g.t::INT, "
    + ", ".join("0.0" for _ in CHANNELS)
    + ", true FROM (SELECT series_id, max(len) AS len FROM p GROUP BY 1) s, "
    "LATERAL (SELECT range AS t FROM range(s.len, 120)) g WHERE s.len < 120"
)
