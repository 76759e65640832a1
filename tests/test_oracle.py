"""Each job equals its reference SQL run in DuckDB over the same landed tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.conftest import SUMMARY, add_report_tables, assert_same_rows, duck_connection, normalized, tables_dir
from tidemark.plans import audit, audit_sql, history, history_sql, jobs, jobs_sql, replay, replay_sql, reports, reports_sql

JOB_MODULES = (replay, audit, reports, jobs, history)


def _pairs():
    pairs = []
    for mod in (replay_sql, audit_sql, reports_sql, jobs_sql, history_sql):
        for const in sorted(dir(mod)):
            if const.endswith("_SQL"):
                name = const[: -len("_SQL")].lower()
                for module in JOB_MODULES:
                    if hasattr(module, name):
                        pairs.append((name, getattr(module, name), getattr(mod, const)))
    return pairs


PAIRS = _pairs()
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(tables_dir(f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    found = duck_connection(folder)
    add_report_tables(found)
    return found


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, con, name, job, sql):
    assert_same_rows(job(spark, folder), con, sql)


@pytest.mark.parametrize("job", [reports.support_summary, jobs.support_report_job, jobs.published_support_summary])
def test_summary_matches_a_count_row_by_row(spark, folder, con, job):
    summary = job(spark, folder)
    assert summary.columns == SUMMARY.names
    assert normalized(summary.collect()) == normalized(con.table("summary").fetchall())


def test_star_join_and_questions_match_a_count_row_by_row(spark, folder, con):
    detail = reports.star_join_detail(spark, folder)
    star = con.table("star").to_arrow_table().to_pylist()
    assert normalized(detail.collect()) == normalized([r[c] for c in detail.columns] for r in star)
    by_month, by_quarter = Counter(), Counter()
    for r in con.table("summary").to_arrow_table().to_pylist():
        by_month[r["month"]] += r["total_interactions"]
        if r["month"] and r["month"].month <= 3:
            by_quarter[f"Q1 {r['month'].year}", r["contact_center_name"]] += r["total_interactions"]
    ranked = [(month, n, 1 + sum(other > n for other in by_month.values())) for month, n in by_month.items()]
    assert normalized(reports.rank_months(spark, folder).collect()) == normalized(ranked)
    quarters = [(*key, n) for key, n in by_quarter.items()]
    assert normalized(reports.quarter_volume_by_center(spark, folder).collect()) == normalized(quarters)
    this_year = [(name, n) for quarter, name, n in quarters if quarter == "Q1 2025"]
    assert normalized(reports.q1_2025_volume_by_center(spark, folder).collect()) == normalized(this_year)
