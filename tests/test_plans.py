"""Physical plans: pruning and pushdown reach the scans, and no slow operators appear."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import tables_dir
from tidemark.plans import audit, replay, reports


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


def test_summary_reads_only_the_columns_it_needs(spark, folder):
    plan = plan_of(reports.support_summary(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    interaction_scans = [s for s in schemas if "interaction_start" in s]
    assert interaction_scans
    for s in interaction_scans:
        assert "notes" not in s and "satisfaction_rating" not in s and "agent_resolution_timestamp" not in s


def test_period_selection_is_pushed_to_the_change_scan(spark, folder):
    plan = plan_of(replay.replay_selected_periods(spark, folder, "202503"))
    # A one-file selection reaches the scan as an equality on source_file.
    assert re.search(r"PushedFilters: \[[^\n]*EqualTo\(source_file,delta/interactions_delta_202503\.csv\)", plan)


@pytest.mark.parametrize("job", [
    replay.replay_changes, replay.validate_replay, replay.key_change_log, audit.check_duplicate_keys,
    audit.exact_duplicate_rows, reports.support_summary, reports.rank_call_duration, reports.call_wrapup_detail,
    reports.longest_calls_per_center, reports.call_duration_percentiles, reports.hourly_arrival_profile,
    reports.change_impact_on_summary, reports.survey_gap_by_center,
], ids=lambda f: f.__name__)
def test_no_python_cartesian_or_nested_loop_operators(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan, slow
