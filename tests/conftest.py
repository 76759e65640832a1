"""Shared fixtures: one local Spark session, DuckDB over the same tables, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
from collections import defaultdict

import pyarrow as pa
import pytest

from tidemark.plans.replay_sql import centers_state
from tidemark.plans.reports_sql import ETL_RUN_SQL, clean_cte
from tidemark.session import build_session

# Instants collected from Spark become naive datetimes in the process zone;
# pinning it to UTC makes them comparable with DuckDB's UTC values.
os.environ["TZ"] = "UTC"
time.tzset()

LANDED_TABLES = (
    "interactions", "interaction_changes", "contact_centers", "center_changes", "service_categories", "landing_files",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="tidemark-warehouse-")
    session = build_session(
        "local[4]",
        app_name="tidemark-tests",
        spark_sql_shuffle_partitions="8",
        spark_sql_warehouse_dir=warehouse,
        spark_driver_memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoint-"))
    yield session


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


STAR = pa.schema([
    ("interaction_id", pa.int64()), ("channel", pa.string()), ("contact_center_id", pa.string()),
    ("interaction_start", pa.timestamp("us")), ("call_duration_minutes", pa.int64()),
    ("contact_center_name", pa.string()), ("department", pa.string()),
])
SUMMARY = pa.schema([
    ("month", pa.date32()), ("channel", pa.string()), ("contact_center_name", pa.string()), ("department", pa.string()),
    ("total_interactions", pa.int64()), ("total_calls", pa.int64()), ("total_call_duration", pa.int64()),
])


def star_rows(con, interactions: str, centers: str) -> list[dict]:
    """Every interaction once for each centre of its id and each category of its id, looked up one by one."""

    def lookup(sql: str) -> dict:
        found = defaultdict(list)
        for key, name in con.sql(sql).fetchall():
            if key is not None:
                found[key].append(name)
        return found

    names = lookup(centers)
    departments = lookup("SELECT category_id, department FROM service_categories")
    rows = []
    for fact in con.sql(interactions).to_arrow_table().to_pylist():
        for name in names.get(fact["contact_center_id"], [None]):
            for department in departments.get(fact["category_id"], [None]):
                row = fact | {"contact_center_name": name, "department": "Unknown" if department is None else department}
                rows.append({column: row[column] for column in STAR.names})
    return rows


def summary_rows(star: list[dict]) -> list[dict]:
    """The monthly summary, counted row by row."""
    groups = defaultdict(list)
    for r in star:
        month = r["interaction_start"] and r["interaction_start"].date().replace(day=1)
        groups[month, r["channel"], r["contact_center_name"], r["department"]].append(r)
    rows = []
    for key, members in groups.items():
        ids = {r["interaction_id"] for r in members} - {None}
        minutes = [r["call_duration_minutes"] for r in members if r["call_duration_minutes"] is not None]
        figures = len(ids), len(ids) if key[1] == "phone" else 0, sum(minutes) if minutes else None
        rows.append(dict(zip(SUMMARY.names, key + figures)))
    return rows


def add_report_tables(con) -> None:
    """``star``, ``summary`` and ``snapshot_summary``, which the reference SQL of the analyses reads."""
    star = star_rows(con, ETL_RUN_SQL, f"WITH {centers_state()} SELECT contact_center_id, contact_center_name FROM centers")
    # The same centres name the snapshot's interactions: only the interactions' changes count.
    snapshot = clean_cte("clean", "(SELECT *, NULL::VARCHAR AS queue FROM interactions)")
    before = star_rows(con, f"WITH {snapshot} SELECT * FROM clean",
                       f"WITH {centers_state()} SELECT contact_center_id, contact_center_name FROM centers")
    tables = {"star": (star, STAR), "summary": (summary_rows(star), SUMMARY), "snapshot_summary": (summary_rows(before), SUMMARY)}
    for name, (rows, schema) in tables.items():
        con.register(name, pa.Table.from_pylist(rows, schema))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = normalized(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want = normalized(rel.fetchall())
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
