"""Reference SQL (DuckDB dialect) stating what the whole-job runs return."""

from __future__ import annotations

from tidemark.plans.replay_sql import REPLAY_CHANGES_SQL, centers_state, interactions_state
from tidemark.plans.reports_sql import ETL_RUN_SQL, clean_cte

_SELECTED = "period IN ('202503', '202505', '202507')"

ETL_RUN_SELECTED_PERIODS_SQL = f"WITH {interactions_state(period_filter=_SELECTED)},\n{clean_cte()}\nSELECT * FROM clean"

# Every file and catalog sink reads back to the rows of one full run.
EXPORT_CSV_SQL = ETL_RUN_SQL
EXPORT_JSON_SQL = ETL_RUN_SQL
EXPORT_PARQUET_SQL = ETL_RUN_SQL
PUBLISH_TO_CATALOG_SQL = ETL_RUN_SQL

CATALOG_REFRESH_JOB_SQL = f"""WITH {interactions_state()},
{centers_state()}
SELECT 'interactions' AS table_name, count(*)::BIGINT AS row_count, 12 AS column_count FROM state
UNION ALL SELECT 'contact_centers', count(*)::BIGINT, 5 FROM centers
UNION ALL SELECT 'service_categories', count(*)::BIGINT, 3 FROM service_categories"""

INCREMENTAL_APPLY_NEW_PERIODS_SQL = REPLAY_CHANGES_SQL

# Whichever file arrives last, the state ends as if all had arrived in order.
APPLY_LATE_PERIOD_SQL = REPLAY_CHANGES_SQL
