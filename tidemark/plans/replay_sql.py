"""Reference SQL (DuckDB dialect) stating what the replay jobs return.

Each constant is one query over views named after the landed tables
(``interactions``, ``interaction_changes``, ``contact_centers``,
``center_changes``, ``service_categories``, ``landing_files``).  Tests run them
in DuckDB and compare with the Spark jobs.  They restate the replay rule
declaratively; the tests also check the Spark replay against a
period-by-period fold.
"""

from __future__ import annotations

INTERACTION_COLUMNS = (
    "interaction_id", "channel", "contact_center_id", "category_id", "timestamp", "interaction_start",
    "agent_resolution_timestamp", "interaction_end", "call_duration_minutes", "satisfaction_rating", "notes",
)
CENTER_COLUMNS = ("contact_center_id", "contact_center_name", "site_region", "seats")

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def trim_ws(x: str) -> str:
    return _TRIM.format(x=x)


def feed_cte(name: str, changes: str, table: str) -> str:
    """Routed change rows of ``table`` with ``period`` and normalised ``act``."""
    pattern = "'^delta/([^/]*)_delta_([0-9]{6})\\.csv$'"
    return f"""{name} AS (
  SELECT c.*, regexp_extract(source_file, {pattern}, 2) AS period,
         lower({trim_ws('action')}) AS act
  FROM {changes} c
  WHERE regexp_matches(source_file, {pattern})
    AND regexp_extract(source_file, {pattern}, 1) = '{table}'
)"""


def state_cte(name: str, base: str, changes: str, table: str, key: str,
              base_cols: tuple[str, ...], extra_cols: tuple[str, ...], period_filter: str = "TRUE") -> str:
    """``name``: the replayed state of ``base`` over the change rows passing ``period_filter``."""
    cols = ", ".join(base_cols)
    extra_null = ", ".join(f"NULL::VARCHAR AS {c}" for c in extra_cols)
    vcols = ", ".join(f"v.{c}" for c in base_cols + extra_cols)
    return f"""{feed_cte(name + '_feed', changes, table)},
{name}_valid AS (
  SELECT * FROM {name}_feed WHERE act IN ('add', 'update', 'delete') AND ({period_filter})
),
{name}_last AS (
  SELECT {key} AS k, max(period) AS lp FROM {name}_valid GROUP BY 1
),
{name} AS (
  SELECT {cols}, {extra_null} FROM {base} b
  WHERE NOT EXISTS (SELECT 1 FROM {name}_last l WHERE l.k IS NOT DISTINCT FROM b.{key})
  UNION ALL
  SELECT {vcols} FROM {name}_valid v
  JOIN {name}_last l ON l.k IS NOT DISTINCT FROM v.{key} AND v.period = l.lp
  WHERE v.act IN ('add', 'update')
)"""


def interactions_state(name: str = "state", period_filter: str = "TRUE") -> str:
    return state_cte(name, "interactions", "interaction_changes", "interactions", "interaction_id",
                     INTERACTION_COLUMNS, ("queue",), period_filter)


def centers_state(name: str = "centers", period_filter: str = "TRUE") -> str:
    return state_cte(name, "contact_centers", "center_changes", "contact_centers", "contact_center_id",
                     CENTER_COLUMNS, ("opened_on",), period_filter)


def _select_state(period_filter: str = "TRUE") -> str:
    return f"WITH {interactions_state(period_filter=period_filter)}\nSELECT * FROM state"


REPLAY_CHANGES_SQL = _select_state()

APPLY_PERIOD_SQL = _select_state("period = '202502'")

REPLAY_SELECTED_PERIODS_SQL = (
    _select_state("period IN ('202503', '202505', '202507')")
)

STATE_AS_OF_PERIOD_SQL = _select_state("period <= '202504'")

APPLY_DELETES_ONE_PERIOD_SQL = f"""WITH {feed_cte('feed', 'interaction_changes', 'interactions')}
SELECT b.* FROM interactions b
WHERE NOT EXISTS (
  SELECT 1 FROM feed f
  WHERE f.period = '202502' AND f.act = 'delete' AND f.interaction_id IS NOT DISTINCT FROM b.interaction_id
)"""

APPLY_UPSERTS_ONE_PERIOD_SQL = (
    _select_state("period = '202502' AND act IN ('add', 'update')")
)

REPLAY_CONTACT_CENTERS_SQL = f"WITH {centers_state()}\nSELECT * FROM centers"

REPLAY_TABLE_SET_SQL = f"""WITH {interactions_state()}, {centers_state()}
SELECT 'interactions' AS table_name, count(*)::BIGINT AS row_count,
       count(DISTINCT interaction_id)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE interaction_id IS NULL)::BIGINT AS null_keys
FROM state
UNION ALL
SELECT 'contact_centers', count(*)::BIGINT, count(DISTINCT contact_center_id)::BIGINT,
       count(*) FILTER (WHERE contact_center_id IS NULL)::BIGINT
FROM centers
UNION ALL
SELECT 'service_categories', count(*)::BIGINT, count(DISTINCT category_id)::BIGINT,
       count(*) FILTER (WHERE category_id IS NULL)::BIGINT
FROM service_categories"""


def _touch_ctes(prefix: str, changes: str, table: str, key: str, base: str) -> str:
    """Per (key, touched period): upsert and delete counts; per base key: its rows."""
    return f"""{feed_cte(prefix + '_feed', changes, table)},
{prefix}_touch AS (
  SELECT {key} AS k, period AS tp,
         count(*) FILTER (WHERE act IN ('add', 'update')) AS u,
         count(*) FILTER (WHERE act = 'delete') AS d
  FROM {prefix}_feed WHERE act IN ('add', 'update', 'delete') GROUP BY 1, 2
),
{prefix}_base AS (SELECT {key} AS k, count(*) AS n FROM {base} GROUP BY 1)"""


def _validation_sql(prefix: str, changes: str, table: str, key: str, base: str) -> str:
    # For every period p with a change file of the table, each key holds the
    # upserts of its last touched period <= p, or its base rows if untouched.
    pattern = "'^delta/([^/]*)_delta_([0-9]{6})\\.csv$'"
    return f"""{_touch_ctes(prefix, changes, table, key, base)},
{prefix}_periods AS (
  SELECT DISTINCT regexp_extract(path, {pattern}, 2) AS period FROM landing_files
  WHERE regexp_matches(path, {pattern}) AND regexp_extract(path, {pattern}, 1) = '{table}'
),
{prefix}_lastp AS (
  SELECT p.period, t.k, max(t.tp) AS tp FROM {prefix}_periods p JOIN {prefix}_touch t ON t.tp <= p.period GROUP BY 1, 2
),
{prefix}_state AS (
  SELECT p.period, b.k, b.n FROM {prefix}_periods p CROSS JOIN {prefix}_base b
  WHERE NOT EXISTS (SELECT 1 FROM {prefix}_lastp l WHERE l.period = p.period AND l.k IS NOT DISTINCT FROM b.k)
  UNION ALL
  SELECT l.period, l.k, t.u FROM {prefix}_lastp l JOIN {prefix}_touch t ON t.k IS NOT DISTINCT FROM l.k AND t.tp = l.tp
),
{prefix}_report AS (
  SELECT '{table}' AS table_name, p.period,
         coalesce(sum(s.n), 0)::BIGINT AS row_count,
         coalesce(sum(s.n) FILTER (WHERE s.k IS NULL), 0)::BIGINT AS null_keys,
         count(*) FILTER (WHERE s.n > 1)::BIGINT AS duplicate_keys
  FROM {prefix}_periods p LEFT JOIN {prefix}_state s ON s.period = p.period
  GROUP BY 1, 2
)"""


VALIDATE_REPLAY_SQL = f"""WITH {_validation_sql('i', 'interaction_changes', 'interactions', 'interaction_id', 'interactions')},
{_validation_sql('c', 'center_changes', 'contact_centers', 'contact_center_id', 'contact_centers')}
SELECT * FROM i_report UNION ALL SELECT * FROM c_report"""


KEY_CHANGE_LOG_SQL = f"""WITH {_touch_ctes('i', 'interaction_changes', 'interactions', 'interaction_id', 'interactions')},
prev AS (
  SELECT c.k, c.tp, max(t.tp) AS prev_tp FROM i_touch c
  JOIN i_touch t ON t.k IS NOT DISTINCT FROM c.k AND t.tp < c.tp GROUP BY 1, 2
),
steps AS (
  SELECT c.k, c.tp, c.u, c.d,
         CASE WHEN p.prev_tp IS NOT NULL THEN pt.u > 0 ELSE coalesce(b.n, 0) > 0 END AS held
  FROM i_touch c
  LEFT JOIN prev p ON p.k IS NOT DISTINCT FROM c.k AND p.tp = c.tp
  LEFT JOIN i_touch pt ON pt.k IS NOT DISTINCT FROM c.k AND pt.tp = p.prev_tp
  LEFT JOIN i_base b ON b.k IS NOT DISTINCT FROM c.k
)
SELECT k AS interaction_id, tp AS period, u::BIGINT AS upserts, d::BIGINT AS deletes,
       CASE WHEN u > 0 AND held THEN 'replaced' WHEN u > 0 THEN 'inserted'
            WHEN held THEN 'deleted' ELSE 'no_op' END AS outcome
FROM steps"""
