"""Reference SQL (DuckDB dialect) stating what the audit jobs return."""

from __future__ import annotations

from tidemark.plans.replay_sql import centers_state, feed_cte, interactions_state, trim_ws
from tidemark.plans.reports_sql import TIME_COLUMNS, eastern, instants_cte, instant, rating, utc_wall

_ACT = f"lower({trim_ws('action')})"
_KIND = f"CASE WHEN {_ACT} IN ('add', 'update') THEN 'upsert' WHEN {_ACT} = 'delete' THEN 'delete' ELSE 'ignored' END"
_CHANGE_FILE = "'^delta/([^/]*)_delta_([0-9]{6})\\.csv$'"
_SNAPSHOT_FILE = "'^initial/([^/]*)\\.csv$'"
_FEED = feed_cte("feed", "interaction_changes", "interactions")

NORMALIZE_ACTIONS_SQL = f"""SELECT interaction_id, source_file, {_ACT} AS action, {_KIND} AS kind
FROM interaction_changes"""

QUARANTINE_IGNORED_CHANGES_SQL = f"""SELECT interaction_id, source_file, action AS action_raw,
       CASE WHEN action IS NULL OR {trim_ws('action')} = '' THEN 'missing_action' ELSE 'unknown_action' END AS reason
FROM interaction_changes WHERE {_KIND} = 'ignored'"""

CHANGE_ACTIVITY_BY_PERIOD_SQL = f"""WITH {_FEED}
SELECT period, CASE WHEN act IN ('add', 'update') THEN 'upsert' WHEN act = 'delete' THEN 'delete' ELSE 'ignored' END AS kind,
       count(*)::BIGINT AS rows, count(DISTINCT interaction_id)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE interaction_id IS NULL)::BIGINT AS null_key_rows
FROM feed GROUP BY 1, 2"""

SAME_PERIOD_CONFLICTS_SQL = f"""WITH {_FEED},
c AS (
  SELECT period, interaction_id,
         count(*) FILTER (WHERE act IN ('add', 'update'))::BIGINT AS upserts,
         count(*) FILTER (WHERE act = 'delete')::BIGINT AS deletes
  FROM feed WHERE act IN ('add', 'update', 'delete') GROUP BY 1, 2
)
SELECT *, CASE WHEN upserts > 0 AND deletes > 0 THEN 'upsert_wins' ELSE 'all_upserts_kept' END AS resolution
FROM c WHERE (upserts > 0 AND deletes > 0) OR upserts > 1"""

CHANGES_TO_CLOSED_MONTHS_SQL = f"""WITH {_FEED},
u AS (
  SELECT interaction_id, period, date_trunc('month', {eastern('interaction_start')})::DATE AS start_month,
         strptime(period || '01', '%Y%m%d')::DATE AS period_month
  FROM feed WHERE act IN ('add', 'update') AND interaction_start IS NOT NULL
)
SELECT interaction_id, period, start_month,
       ((year(period_month) - year(start_month)) * 12 + month(period_month) - month(start_month))::INTEGER AS months_late
FROM u WHERE start_month < period_month"""

SCAN_CHANGE_FEED_SQL = f"""WITH {_FEED}
SELECT interaction_id, channel, contact_center_id, category_id, timestamp, interaction_start,
       agent_resolution_timestamp, interaction_end, call_duration_minutes, satisfaction_rating, notes, queue,
       period, act AS action
FROM feed"""

ROUTE_CHANGE_FILES_SQL = f"""SELECT path, regexp_extract(path, {_CHANGE_FILE}, 1) AS table_name,
       regexp_extract(path, {_CHANGE_FILE}, 2) AS period,
       regexp_extract(path, {_CHANGE_FILE}, 1) IN (
         SELECT regexp_extract(path, {_SNAPSHOT_FILE}, 1) FROM landing_files WHERE regexp_matches(path, {_SNAPSHOT_FILE})
       ) AS known
FROM landing_files WHERE regexp_matches(path, {_CHANGE_FILE})"""

DISCOVER_PERIODS_SQL = """SELECT DISTINCT regexp_extract(regexp_extract(path, '^delta/([^/]*)\\.csv$', 1), '([0-9]{6})$', 1) AS period
FROM landing_files
WHERE regexp_matches(path, '^delta/([^/]*)\\.csv$')
  AND regexp_matches(regexp_extract(path, '^delta/([^/]*)\\.csv$', 1), '[0-9]{6}$')"""

LOAD_SNAPSHOT_FOLDER_SQL = f"""WITH files AS (
  SELECT regexp_extract(path, {_SNAPSHOT_FILE}, 1) AS table_name, path, header AS columns
  FROM landing_files WHERE regexp_matches(path, {_SNAPSHOT_FILE})
),
counts AS (
  SELECT 'interactions' AS table_name, count(*)::BIGINT AS row_count FROM interactions
  UNION ALL SELECT 'contact_centers', count(*)::BIGINT FROM contact_centers
  UNION ALL SELECT 'service_categories', count(*)::BIGINT FROM service_categories
)
SELECT f.table_name, f.path, f.columns, c.row_count FROM files f LEFT JOIN counts c USING (table_name)"""

FILE_ARRIVAL_ORDER_SQL = f"""WITH r AS (
  SELECT path, regexp_extract(path, {_CHANGE_FILE}, 1) AS table_name,
         regexp_extract(path, {_CHANGE_FILE}, 2) AS period, modified_at
  FROM landing_files WHERE regexp_matches(path, {_CHANGE_FILE})
    AND regexp_extract(path, {_CHANGE_FILE}, 1) IN (
      SELECT regexp_extract(path, {_SNAPSHOT_FILE}, 1) FROM landing_files WHERE regexp_matches(path, {_SNAPSHOT_FILE}))
)
SELECT f.table_name, f.path, f.period, timezone('UTC', f.modified_at) AS modified_at, min(g.period) AS later_period
FROM r f JOIN r g ON g.table_name = f.table_name AND g.period > f.period AND g.modified_at < f.modified_at
GROUP BY 1, 2, 3, 4"""

CHANGE_FILE_COLUMNS_SQL = f"""WITH snaps AS (
  SELECT regexp_extract(path, {_SNAPSHOT_FILE}, 1) AS table_name, header FROM landing_files
  WHERE regexp_matches(path, {_SNAPSHOT_FILE})
),
routes AS (
  SELECT path, regexp_extract(path, {_CHANGE_FILE}, 1) AS table_name, header FROM landing_files
  WHERE regexp_matches(path, {_CHANGE_FILE})
    AND regexp_extract(path, {_CHANGE_FILE}, 1) IN (SELECT table_name FROM snaps)
),
names AS (
  SELECT table_name, unnest(header) AS column_name FROM snaps
  UNION SELECT table_name, unnest(header) FROM routes
)
SELECT n.table_name, n.column_name,
       EXISTS (SELECT 1 FROM snaps s WHERE s.table_name = n.table_name AND list_contains(s.header, n.column_name)) AS in_snapshot,
       (SELECT count(*) FROM routes r WHERE r.table_name = n.table_name AND list_contains(r.header, n.column_name))::BIGINT
         AS files_with_column,
       (SELECT count(*) FROM routes r WHERE r.table_name = n.table_name)::BIGINT AS files
FROM names n WHERE n.column_name <> 'action'"""


def _profile(table: str, key: str, source: str) -> str:
    return f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys
FROM (SELECT {key} AS k, count(*) AS n FROM {source} GROUP BY 1)"""


VALIDATE_SNAPSHOTS_SQL = "\nUNION ALL\n".join([
    _profile("interactions", "interaction_id", "interactions"),
    _profile("contact_centers", "contact_center_id", "contact_centers"),
    _profile("service_categories", "category_id", "service_categories"),
])

_STATES = f"WITH {interactions_state()},\n{centers_state()}\n"

CHECK_NULL_KEYS_SQL = _STATES + """SELECT 'interactions' AS table_name, count(*) FILTER (WHERE interaction_id IS NULL)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE interaction_id IS NULL) > 0 AS any_null FROM state
UNION ALL SELECT 'contact_centers', count(*) FILTER (WHERE contact_center_id IS NULL)::BIGINT,
       count(*) FILTER (WHERE contact_center_id IS NULL) > 0 FROM centers
UNION ALL SELECT 'service_categories', count(*) FILTER (WHERE category_id IS NULL)::BIGINT,
       count(*) FILTER (WHERE category_id IS NULL) > 0 FROM service_categories"""

CHECK_DUPLICATE_KEYS_SQL = _STATES + """SELECT interaction_id, count(*)::BIGINT AS row_count,
       count(DISTINCT (interaction_id, channel, contact_center_id, category_id, timestamp, interaction_start,
                       agent_resolution_timestamp, interaction_end, call_duration_minutes, satisfaction_rating,
                       notes, queue))::BIGINT AS distinct_rows
FROM state GROUP BY 1 HAVING count(*) > 1"""

EXACT_DUPLICATE_ROWS_SQL = """SELECT 'snapshot' AS source, interaction_id, copies FROM (
  SELECT interaction_id, count(*)::BIGINT AS copies FROM interactions
  GROUP BY interaction_id, channel, contact_center_id, category_id, timestamp, interaction_start,
           agent_resolution_timestamp, interaction_end, call_duration_minutes, satisfaction_rating, notes
  HAVING count(*) > 1
)
UNION ALL
SELECT source_file, interaction_id, copies FROM (
  SELECT source_file, interaction_id, count(*)::BIGINT AS copies
  FROM interaction_changes
  GROUP BY source_file, interaction_id, action, channel, contact_center_id, category_id, timestamp,
           interaction_start, agent_resolution_timestamp, interaction_end, call_duration_minutes,
           satisfaction_rating, notes, queue
  HAVING count(*) > 1
)"""

ORPHAN_FACTS_SQL = _STATES + """SELECT 'contact_center' AS dimension, contact_center_id AS value, count(*)::BIGINT AS rows
FROM state s WHERE NOT EXISTS (SELECT 1 FROM centers c WHERE c.contact_center_id = s.contact_center_id)
GROUP BY 1, 2
UNION ALL
SELECT 'category', category_id::VARCHAR, count(*)::BIGINT
FROM state s WHERE NOT EXISTS (SELECT 1 FROM service_categories c WHERE c.category_id = s.category_id)
GROUP BY 1, 2"""

CENTERS_WITHOUT_INTERACTIONS_SQL = _STATES + """SELECT contact_center_id, contact_center_name FROM centers c
WHERE NOT EXISTS (SELECT 1 FROM state s WHERE s.contact_center_id = c.contact_center_id)"""

DIMENSION_NAME_COLLISIONS_SQL = _STATES + """SELECT contact_center_name, count(DISTINCT contact_center_id)::BIGINT AS center_ids,
       list_sort(list(DISTINCT contact_center_id)) AS ids
FROM centers WHERE contact_center_name IS NOT NULL AND contact_center_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT contact_center_id) > 1"""

NONSTANDARD_CHANNELS_SQL = _STATES + """SELECT channel, count(*)::BIGINT AS rows FROM state
WHERE channel IS NULL OR channel NOT IN ('phone', 'chat', 'email', 'sms') GROUP BY 1"""

TIME_ORDER_VIOLATIONS_SQL = f"WITH {interactions_state()},\n{centers_state()},\n{instants_cte()}\n" + """SELECT interaction_id, contact_center_id,
       CASE WHEN agent_resolution_timestamp < interaction_start THEN 'resolution_before_start'
            WHEN interaction_end < agent_resolution_timestamp THEN 'end_before_resolution'
            WHEN interaction_end < interaction_start THEN 'end_before_start' END AS violation
FROM inst
WHERE agent_resolution_timestamp < interaction_start OR interaction_end < agent_resolution_timestamp
   OR interaction_end < interaction_start"""

DURATION_MISMATCH_SQL = f"WITH {interactions_state()},\n{centers_state()},\n{instants_cte()}\n" + """SELECT interaction_id, call_duration_minutes,
       trunc(epoch(interaction_end - interaction_start) / 60)::BIGINT AS elapsed_minutes
FROM inst
WHERE channel = 'phone' AND call_duration_minutes IS NOT NULL AND interaction_start IS NOT NULL
  AND interaction_end IS NOT NULL
  AND abs(call_duration_minutes - trunc(epoch(interaction_end - interaction_start) / 60)) > 1"""

LOCALIZE_TIMESTAMPS_SQL = "SELECT interaction_id, " + ", ".join(f"{eastern(c)} AS {c}" for c in TIME_COLUMNS) + " FROM interactions"

# Instants are given as UTC timestamps without zone, the form Spark's collected instants take in a UTC process.
PARSE_UTC_INSTANTS_SQL = (
    "SELECT interaction_id, " + ", ".join(f"timezone('UTC', {instant(c)}) AS {c}" for c in TIME_COLUMNS)
    + " FROM interactions"
)

COERCE_RATINGS_SQL = f"""SELECT interaction_id, satisfaction_rating AS rating_text, {rating('satisfaction_rating')} AS satisfaction_rating
FROM interactions"""

MONTH_SHIFT_ROWS_SQL = f"""SELECT * FROM (
  SELECT interaction_id, date_trunc('month', {utc_wall('interaction_start')})::DATE AS utc_month,
         date_trunc('month', {eastern('interaction_start')})::DATE AS eastern_month
  FROM interactions WHERE interaction_start IS NOT NULL
) WHERE utc_month <> eastern_month"""

CHANGE_LATENCY_BY_PERIOD_SQL = f"""WITH {_FEED},
rows AS (
  SELECT f.period,
         CASE WHEN f.act IN ('add', 'update') THEN 'upsert' ELSE 'delete' END AS kind,
         epoch(l.modified_at - {instant('f.interaction_start')}) / 86400.0 AS days
  FROM feed f JOIN landing_files l ON l.path = f.source_file
  WHERE f.act IN ('add', 'update', 'delete') AND f.interaction_start IS NOT NULL
)
SELECT period, kind, count(*)::BIGINT AS rows, avg(days) AS avg_days_late, max(days) AS max_days_late,
       count(*) FILTER (WHERE days > 30)::BIGINT AS rows_over_30_days
FROM rows GROUP BY 1, 2"""
