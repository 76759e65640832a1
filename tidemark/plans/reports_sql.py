"""Reference SQL (DuckDB dialect) stating what the report jobs return.

The analyses read three relations besides the landed tables: ``star`` (every
current interaction with its centre and department), ``summary`` (the monthly
summary of it) and ``snapshot_summary`` (the same before any change).
"""

from __future__ import annotations

from tidemark.plans.replay_sql import centers_state, interactions_state, trim_ws

TIME_COLUMNS = ("timestamp", "interaction_start", "agent_resolution_timestamp", "interaction_end")


def instant(x: str) -> str:
    """Time text as TIMESTAMPTZ; text without an offset is UTC."""
    return f"(CASE WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {x} ELSE {x} || 'Z' END)::TIMESTAMPTZ"


def eastern(x: str) -> str:
    return f"timezone('America/New_York', {instant(x)})"


def utc_wall(x: str) -> str:
    return f"timezone('UTC', {instant(x)})"


def rating(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN {t}::DOUBLE END)"


def clean_cte(name: str = "clean", state: str = "state") -> str:
    times = ", ".join(f"{eastern(c)} AS {c}" for c in TIME_COLUMNS)
    return f"""{name} AS (
  SELECT interaction_id, channel, contact_center_id, category_id, {times},
         call_duration_minutes, {rating('satisfaction_rating')} AS satisfaction_rating, notes, queue
  FROM {state}
)"""


def instants_cte(name: str = "inst", state: str = "state") -> str:
    times = ", ".join(f"{instant(c)} AS {c}" for c in TIME_COLUMNS)
    return f"""{name} AS (
  SELECT interaction_id, channel, contact_center_id, category_id, {times},
         call_duration_minutes, {rating('satisfaction_rating')} AS satisfaction_rating, notes, queue
  FROM {state}
)"""


BASE_INSTANTS = f"WITH {interactions_state()},\n{centers_state()},\n{instants_cte()}\n"

ETL_RUN_SQL = f"WITH {interactions_state()},\n{clean_cte()}\nSELECT * FROM clean"

RANK_CALL_DURATION_SQL = """WITH sums AS (
  SELECT contact_center_name, sum(total_call_duration) AS m, sum(total_calls) AS c
  FROM summary WHERE channel = 'phone' GROUP BY 1
)
SELECT contact_center_name,
       CASE WHEN c <> 0 THEN ((m * 100 - (((m * 100) % c) + c) % c) // c)::DECIMAL(38, 0) / 100 END::DECIMAL(18, 2)
         AS avg_call_duration,
       (rank() OVER (ORDER BY m::DOUBLE / nullif(c, 0) DESC NULLS LAST))::INTEGER AS rank
FROM sums"""

CALL_WRAPUP_DETAIL_SQL = f"WITH {interactions_state()},\n{clean_cte()}\n" + """SELECT *,
       (CASE WHEN agent_resolution_timestamp IS NULL OR interaction_end IS NULL THEN NULL
             ELSE trunc(epoch(interaction_end - agent_resolution_timestamp) / 60) END)::BIGINT AS timediff
FROM clean WHERE channel = 'phone'"""

_GAP = "trunc(epoch(interaction_end - agent_resolution_timestamp) / 60)"

SURVEY_GAP_BY_CENTER_SQL = BASE_INSTANTS + f""", phone AS (
  SELECT i.*, cc.contact_center_name, {_GAP} AS gap
  FROM inst i LEFT JOIN centers cc ON i.contact_center_id = cc.contact_center_id
  WHERE i.channel = 'phone'
)
SELECT contact_center_name,
       count(DISTINCT interaction_id)::BIGINT AS calls,
       count(DISTINCT CASE WHEN gap >= 1 THEN interaction_id END)::BIGINT AS gap_calls,
       count(DISTINCT CASE WHEN satisfaction_rating IS NOT NULL THEN interaction_id END)::BIGINT AS rated_calls,
       avg(gap)::DOUBLE AS avg_gap_minutes
FROM phone GROUP BY 1"""

AGENT_WORK_TIME_SQL = BASE_INSTANTS + """SELECT cc.contact_center_name,
       count(DISTINCT i.interaction_id)::BIGINT AS calls,
       avg(epoch(i.agent_resolution_timestamp - i.interaction_start) / 60.0)::DOUBLE AS avg_work_minutes
FROM inst i LEFT JOIN centers cc ON i.contact_center_id = cc.contact_center_id
WHERE i.channel = 'phone' GROUP BY 1"""

DEPARTMENT_QUARTER_VOLUME_SQL = """SELECT year(month)::INTEGER AS year, quarter(month)::INTEGER AS quarter, department,
       sum(total_interactions)::BIGINT AS total_interactions, sum(total_calls)::BIGINT AS total_calls,
       sum(total_call_duration)::BIGINT AS total_call_duration
FROM summary WHERE month IS NOT NULL GROUP BY 1, 2, 3"""

CENTER_SCORECARD_SQL = """WITH g AS (
  SELECT month, contact_center_name, sum(total_interactions)::BIGINT AS interactions,
         sum(total_calls)::BIGINT AS calls,
         sum(CASE WHEN channel = 'phone' THEN total_call_duration END) AS pm
  FROM summary WHERE month IS NOT NULL GROUP BY 1, 2
)
SELECT month, contact_center_name, interactions, calls,
       CASE WHEN calls <> 0 THEN pm::DOUBLE / calls END AS avg_call_minutes,
       (rank() OVER (PARTITION BY month ORDER BY interactions DESC))::INTEGER AS rank_in_month
FROM g"""

DAILY_VOLUME_BY_CENTER_SQL = """SELECT interaction_start::DATE AS day, contact_center_name,
       count(DISTINCT interaction_id)::BIGINT AS interactions,
       count(DISTINCT CASE WHEN channel = 'phone' THEN interaction_id END)::BIGINT AS calls
FROM star WHERE interaction_start IS NOT NULL GROUP BY 1, 2"""

HOURLY_ARRIVAL_PROFILE_SQL = f"WITH {interactions_state()},\n{clean_cte()}\n" + """, rows AS (
  SELECT isodow(interaction_start)::INTEGER AS weekday, hour(interaction_start)::INTEGER AS hour, interaction_id
  FROM clean WHERE interaction_start IS NOT NULL
)
SELECT weekday, hour, count(DISTINCT interaction_id)::BIGINT AS interactions,
       count(DISTINCT interaction_id)::DOUBLE / (SELECT count(DISTINCT interaction_id) FROM rows) AS share
FROM rows GROUP BY 1, 2"""

CHANNEL_MIX_BY_MONTH_SQL = """WITH g AS (
  SELECT month, channel, sum(total_interactions)::BIGINT AS interactions FROM summary
  WHERE month IS NOT NULL GROUP BY 1, 2
)
SELECT month, channel, interactions,
       interactions::DOUBLE / nullif(sum(interactions) OVER (PARTITION BY month), 0) AS share
FROM g"""

_MONTHLY = """WITH monthly AS (
  SELECT contact_center_name, month, sum(total_interactions)::BIGINT AS interactions
  FROM summary WHERE month IS NOT NULL GROUP BY 1, 2
)
"""

MONTH_OVER_MONTH_CHANGE_SQL = _MONTHLY + """SELECT a.contact_center_name, a.month, a.interactions, b.interactions AS previous,
       a.interactions - b.interactions AS change
FROM monthly a LEFT JOIN monthly b
  ON b.contact_center_name IS NOT DISTINCT FROM a.contact_center_name AND b.month = a.month - INTERVAL 1 MONTH"""

BUSIEST_MONTH_PER_CENTER_SQL = _MONTHLY + """SELECT contact_center_name, month, interactions FROM monthly m
WHERE interactions = (SELECT max(interactions) FROM monthly x
                      WHERE x.contact_center_name IS NOT DISTINCT FROM m.contact_center_name)"""

RUNNING_TOTALS_BY_CENTER_SQL = _MONTHLY + """SELECT contact_center_name, month, interactions,
       (sum(interactions) OVER (PARTITION BY contact_center_name, year(month) ORDER BY month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS year_to_date
FROM monthly"""

_PHONE_DURATIONS = """WITH calls AS (
  SELECT contact_center_name, interaction_id, call_duration_minutes FROM star
  WHERE channel = 'phone' AND call_duration_minutes IS NOT NULL
)
"""

LONGEST_CALLS_PER_CENTER_SQL = _PHONE_DURATIONS + """SELECT * FROM (
  SELECT contact_center_name, interaction_id, call_duration_minutes,
         (rank() OVER (PARTITION BY contact_center_name ORDER BY call_duration_minutes DESC))::INTEGER AS rank
  FROM calls
) WHERE rank <= 10"""

CALL_DURATION_PERCENTILES_SQL = _PHONE_DURATIONS + """, ranked AS (
  SELECT contact_center_name, call_duration_minutes AS d,
         row_number() OVER (PARTITION BY contact_center_name ORDER BY call_duration_minutes) AS rn,
         count(*) OVER (PARTITION BY contact_center_name) AS n
  FROM calls
)
SELECT contact_center_name, max(n)::BIGINT AS calls,
       min(CASE WHEN rn >= ceil(0.5 * n) THEN d END)::BIGINT AS p50,
       min(CASE WHEN rn >= ceil(0.9 * n) THEN d END)::BIGINT AS p90,
       max(d)::BIGINT AS max_minutes
FROM ranked GROUP BY 1"""

SATISFACTION_BY_CENTER_SQL = f"WITH {interactions_state()},\n{centers_state()},\n{clean_cte()}\n" + """SELECT cc.contact_center_name, count(*)::BIGINT AS rows, count(i.satisfaction_rating)::BIGINT AS rated,
       avg(i.satisfaction_rating) AS avg_rating, count(i.satisfaction_rating)::DOUBLE / count(*) AS rated_share
FROM clean i LEFT JOIN centers cc ON i.contact_center_id = cc.contact_center_id GROUP BY 1"""

RATING_DISTRIBUTION_SQL = f"WITH {interactions_state()},\n{centers_state()},\n{clean_cte()}\n" + """SELECT cc.contact_center_name, i.satisfaction_rating, count(*)::BIGINT AS rows
FROM clean i LEFT JOIN centers cc ON i.contact_center_id = cc.contact_center_id
WHERE i.satisfaction_rating IS NOT NULL GROUP BY 1, 2"""

CHANGE_IMPACT_ON_SUMMARY_SQL = """WITH a AS (SELECT month, contact_center_name, sum(total_interactions) AS v FROM summary GROUP BY 1, 2),
b AS (SELECT month, contact_center_name, sum(total_interactions) AS v FROM snapshot_summary GROUP BY 1, 2)
SELECT coalesce(a.month, b.month) AS month,
       CASE WHEN a.v IS NOT NULL THEN a.contact_center_name ELSE b.contact_center_name END AS contact_center_name,
       coalesce(b.v, 0)::BIGINT AS before, coalesce(a.v, 0)::BIGINT AS after,
       (coalesce(a.v, 0) - coalesce(b.v, 0))::BIGINT AS change
FROM a FULL OUTER JOIN b
  ON a.month IS NOT DISTINCT FROM b.month AND a.contact_center_name IS NOT DISTINCT FROM b.contact_center_name
WHERE coalesce(a.v, 0) <> coalesce(b.v, 0)"""
