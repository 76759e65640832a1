"""Reference SQL (DuckDB dialect) stating what the history, comparison and staffing jobs return."""

from __future__ import annotations

from tidemark.plans.replay_sql import INTERACTION_COLUMNS, centers_state, feed_cte, interactions_state
from tidemark.plans.reports_sql import BASE_INSTANTS, ETL_RUN_SQL, clean_cte

_ROW = ", ".join(INTERACTION_COLUMNS)

_HISTORY = f"""{feed_cte('feed', 'interaction_changes', 'interactions')},
valid AS (SELECT * FROM feed WHERE act IN ('add', 'update', 'delete')),
came AS (
  SELECT {_ROW}, queue, period AS valid_from FROM valid WHERE act <> 'delete'
  UNION ALL
  SELECT {_ROW}, NULL, NULL FROM interactions
),
history AS (
  SELECT c.*, (SELECT min(v.period) FROM valid v WHERE v.interaction_id IS NOT DISTINCT FROM c.interaction_id
               AND v.period > coalesce(c.valid_from, '')) AS valid_to
  FROM came c
)"""

BUILD_INTERACTION_HISTORY_SQL = f"WITH {_HISTORY} SELECT * FROM history"

STATE_SIZE_BY_PERIOD_SQL = f"""WITH {_HISTORY},
periods AS (
  SELECT DISTINCT regexp_extract(path, '_([0-9]{{6}})\\.csv$', 1) AS period FROM landing_files
  WHERE regexp_matches(path, '^delta/interactions_delta_[0-9]{{6}}\\.csv$')
)
SELECT period, contact_center_id, count(*)::BIGINT AS row_count, count(DISTINCT interaction_id)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE interaction_id IS NULL)::BIGINT AS null_keys
FROM periods JOIN history ON coalesce(valid_from, '') <= period AND coalesce(valid_to, '999999') > period
GROUP BY ALL"""

PUBLISH_UNIQUE_INTERACTIONS_SQL = f"""WITH run AS ({ETL_RUN_SQL}), versions AS (SELECT DISTINCT * FROM run)
SELECT * FROM versions WHERE interaction_id IN (SELECT interaction_id FROM versions GROUP BY 1 HAVING count(*) = 1)"""

_SIDES = ("old", "new")
_COMPARED = [*INTERACTION_COLUMNS[1:], "queue"]
_VALUES = ", ".join(f"list_sort(list(DISTINCT coalesce('=' || {c}::VARCHAR, ''))) AS {c}" for c in _COMPARED)
_CHANGED = ", ".join(f"CASE WHEN o.{c} <> n.{c} THEN '{c}' END" for c in _COMPARED)

COMPARE_WITH_PREVIOUS_RUN_SQL = f"""WITH {interactions_state('old_state', "period <= '202505'")}, {clean_cte('old', 'old_state')},
{interactions_state('new_state')}, {clean_cte('new', 'new_state')},
""" + ",\n".join(f"""{side}_keys AS (
  SELECT interaction_id, count(*)::BIGINT AS n, list_sort(list({side}::VARCHAR)) AS rows, {_VALUES} FROM {side} GROUP BY 1
)""" for side in _SIDES) + f"""
SELECT CASE WHEN o.n IS NULL THEN n.interaction_id ELSE o.interaction_id END AS interaction_id,
       CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       coalesce(o.n, 0) AS previous_rows, coalesce(n.n, 0) AS new_rows,
       list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_columns
FROM old_keys o FULL JOIN new_keys n ON coalesce(o.interaction_id::VARCHAR, '') = coalesce(n.interaction_id::VARCHAR, '')
WHERE o.rows IS DISTINCT FROM n.rows"""

# Counts the open calls anew at every start of a call and at every midnight inside one.
PEAK_CONCURRENT_CALLS_SQL = BASE_INSTANTS + """, calls AS (
  SELECT contact_center_id AS id, interaction_start AS s, agent_resolution_timestamp AS e FROM inst
  WHERE channel = 'phone' AND interaction_start < agent_resolution_timestamp
),
moments AS (
  SELECT id, s AS at FROM calls
  UNION
  SELECT id, timezone('America/New_York', unnest(generate_series(
    date_trunc('day', timezone('America/New_York', s)) + INTERVAL 1 DAY, timezone('America/New_York', e), INTERVAL 1 DAY)))
  FROM calls
),
counted AS (
  SELECT m.id, m.at, timezone('America/New_York', m.at)::DATE AS day, count(*)::BIGINT AS n
  FROM moments m JOIN calls c ON c.id IS NOT DISTINCT FROM m.id AND c.s <= m.at AND c.e > m.at GROUP BY ALL
),
best AS (SELECT id, day, max(n) AS peak FROM counted GROUP BY ALL)
SELECT b.id AS contact_center_id, b.day, b.peak, min(c.at) AS peak_start,
       (SELECT max(seats) FROM centers WHERE contact_center_id = b.id) AS seats
FROM best b JOIN counted c ON c.id IS NOT DISTINCT FROM b.id AND c.day = b.day AND c.n = b.peak
GROUP BY ALL"""
