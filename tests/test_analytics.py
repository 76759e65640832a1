"""Analyses without exact reference SQL, checked against brute-force results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import tables_dir
from tidemark.operators import analytics as an
from tidemark.operators import reports as rp
from tidemark.plans import reports


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def test_approx_distinct_within_five_percent(spark, folder):
    got = {r.month: r.distinct_estimate for r in reports.approx_distinct_by_month(spark, folder).collect()}
    exact = {}
    clean = reports._current(spark, folder).interactions
    for r in clean.where("interaction_start is not null").selectExpr(
            "trunc(to_date(interaction_start), 'month') as m", "interaction_id").distinct().groupBy("m").count().collect():
        exact[r.m] = r["count"]
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_approx_quantiles_rank_error(spark, folder):
    star = reports._star(reports._current(spark, folder))
    durations = defaultdict(list)
    for r in star.where("channel = 'phone' and call_duration_minutes is not null").select(
            "contact_center_name", "call_duration_minutes").collect():
        durations[r.contact_center_name].append(r.call_duration_minutes)
    rows = reports.approx_call_duration_quantiles(spark, folder).collect()
    assert {r.contact_center_name for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r.contact_center_name])
        n = len(values)
        assert r.calls == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.contact_center_name, got)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n), (r.contact_center_name, p)


def test_forecast_matches_least_squares(spark):
    # Made-up monthly totals: one centre with a trend, one with a single month.
    import datetime as dt

    rows = [(dt.date(2025, m, 1), "phone", "North", "Billing", 10 * m + (m % 2), 0, None) for m in range(1, 7)]
    rows.append((dt.date(2025, 3, 1), "chat", "South", "Unknown", 7, 0, None))
    summary = spark.createDataFrame(
        rows,
        "month date, channel string, contact_center_name string, department string, total_interactions long, "
        "total_calls long, total_call_duration long",
    )
    got = {r.contact_center_name: r for r in an.volume_forecast_by_center(summary).collect()}
    assert got["North"].forecast_month == dt.date(2025, 7, 1)
    x = np.arange(1, 7, dtype=float)
    y = np.array([10 * m + (m % 2) for m in range(1, 7)], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    assert got["North"].forecast_interactions == pytest.approx(slope * 7 + intercept, rel=1e-9)
    assert got["North"].history_months == 6 and got["North"].last_month_interactions == 60
    assert got["South"].forecast_interactions == pytest.approx(7.0)


def test_top_calls_keep_ties_at_the_cut(spark):
    # Calls made up for the test.
    facts = spark.createDataFrame(
        [(f"I{i}", "phone", "CC1", d) for i, d in enumerate([9, 9, 8, 8, 8, 7, 1])] + [("J", "phone", None, 5)],
        "interaction_id string, channel string, contact_center_id string, call_duration_minutes long",
    )
    centers = spark.createDataFrame([("CC1", "North")], "contact_center_id string, contact_center_name string")
    star = rp.attach_centers(facts, centers)
    got = sorted((r.contact_center_name or "", r.call_duration_minutes, r.rank) for r in an.longest_calls_per_center(star, 3).collect())
    assert got == sorted([("North", 9, 1), ("North", 9, 1), ("North", 8, 3), ("North", 8, 3), ("North", 8, 3), ("", 5, 1)])
    pct = {r.contact_center_name: (r.calls, r.p50, r.p90, r.max_minutes) for r in an.call_duration_percentiles(star).collect()}
    assert pct["North"] == (7, 8, 9, 9)
    assert pct[None] == (1, 5, 5, 5)
