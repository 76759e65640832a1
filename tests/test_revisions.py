"""Derived change files, summaries under the names of the day, the revision ledger and call lengths, against row-by-row counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.conftest import duck_connection, normalized, star_rows, summary_rows, tables_dir
from tidemark.operators.changes import apply_period
from tidemark.operators.history import changes_between, with_absences
from tidemark.plans import history, replay, reports
from tidemark.plans.replay_sql import centers_state, interactions_state
from tidemark.plans.reports_sql import BASE_INSTANTS, ETL_RUN_SQL, clean_cte

PERIODS = ["000000", "202502", "202503", "202504", "202505", "202506"]  # the first one stands for the snapshots alone
NAMES = "SELECT contact_center_id, contact_center_name FROM centers"
GROUP = ("month", "channel", "contact_center_name", "department")
FIGURES = ("total_interactions", "total_calls", "total_call_duration")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


def centers_sql(period: str) -> str:
    return f"WITH {centers_state(period_filter=f'period <= {period!r}')} {NAMES}"


def report(con, period: str) -> Counter:
    """Every figure of the summary as a run that ended with the period gave it."""
    facts = f"WITH {interactions_state(period_filter=f'period <= {period!r}')}, {clean_cte()} SELECT * FROM clean"
    rows = summary_rows(star_rows(con, facts, centers_sql(period)))
    return Counter({(*(r[c] for c in GROUP), f): r[f] or 0 for r in rows for f in FIGURES})


def test_ledger_explains_every_report(spark, folder, con):
    ledger = history.summary_revision_ledger(spark, folder, "ledger_test_" + folder.rpartition("/")[2].replace(".", "_"))
    reported = [report(con, p) for p in PERIODS]
    want = []
    for period, before, after in zip(PERIODS[1:], reported, reported[1:]):
        for group in {key[:-1] for key in [*before, *after]}:
            change = [after[*group, f] - before[*group, f] for f in FIGURES]
            if any(change):
                want.append((period, *group, *change))
    assert ledger.columns == ["period", *GROUP, "interactions_change", "calls_change", "minutes_change"]
    assert normalized(ledger.collect()) == normalized(want)


def test_summary_under_the_names_of_the_day(spark, folder, con):
    names = {p: defaultdict(list) for p in PERIODS}
    for period, found in names.items():
        for key, name in con.sql(centers_sql(period)).fetchall():
            if key is not None:
                found[key].append(name)
    star = []
    facts = star_rows(con, ETL_RUN_SQL, "SELECT NULL, NULL")
    for fact in facts:
        start = fact["interaction_start"]
        month = f"{start:%Y%m}" if start else PERIODS[-1]
        seen = names[max(p for p in PERIODS if p <= month)]
        star += [fact | {"contact_center_name": name} for name in seen.get(fact["contact_center_id"], [None])]
    got = history.point_in_time_summary(spark, folder)
    assert got.columns == [*GROUP, *FIGURES]
    assert normalized(got.collect()) == normalized([r[c] for c in got.columns] for r in summary_rows(star))


def test_derived_change_file_gives_the_new_state(spark, folder):
    previous, new = replay.state_as_of_period(spark, folder), replay.replay_changes(spark, folder)
    changes = history.derive_change_file(spark, folder)
    assert changes.columns == [new.columns[0], "action", *new.columns[1:]]
    feed = changes.selectExpr("*", "'202507' as period", "'made here' as source_file")
    applied = apply_period(previous, feed, "interaction_id", "202507").select(new.columns)
    assert normalized(applied.collect()) == normalized(new.collect())
    assert normalized(changes.collect()) == normalized(changes_between(previous, new, "interaction_id").collect())
    assert history.derive_change_file(spark, folder, "202506").count() == 0


def test_changes_between_small_states(spark):
    schema = "k bigint, a string"
    old = spark.createDataFrame([(1, "x"), (2, "x"), (2, "x"), (3, None), (None, "x"), (5, "")], schema)
    new = spark.createDataFrame([(1, "x"), (2, "x"), (4, "y"), (4, "y"), (None, "x"), (None, "x"), (5, None)], schema)
    found = Counter(map(tuple, changes_between(old, new, "k").collect()))
    assert found == Counter([(2, "update", "x"), (3, "delete", None), (4, "add", "y"), (4, "add", "y"),
                             (None, "update", "x"), (None, "update", "x"), (5, "update", None)])


def test_absences_close_the_gaps_of_a_history(spark):
    rows = [("a", "A", None, "202502"), ("a", "A2", "202504", None), ("b", "B", "202503", "202505"), ("c", "C", None, None)]
    full = with_absences(spark.createDataFrame(rows, "id string, name string, valid_from string, valid_to string"), "id")
    gaps = [("a", None, "202502", "202504"), ("b", None, None, "202503"), ("b", None, "202505", None)]
    assert Counter(map(tuple, full.collect())) == Counter(rows + gaps)


def test_parts_of_call_length(spark, folder, con):
    times = ("interaction_start", "agent_resolution_timestamp", "interaction_end")
    micros = ", ".join(f"epoch_us({t}) AS t{i}" for i, t in enumerate(times))
    calls = con.sql(f"""{BASE_INSTANTS} SELECT cc.contact_center_name AS name, coalesce(s.department, 'Unknown') AS department, {micros}
        FROM inst i LEFT JOIN centers cc USING (contact_center_id) LEFT JOIN service_categories s USING (category_id)
        WHERE channel = 'phone'""").fetchall()
    calls = [(name, dep, Fraction(r - s, 60_000_000), Fraction(e - r, 60_000_000))
             for name, dep, s, r, e in calls if None not in (s, r, e)]

    def mean(values) -> Fraction:
        values = list(values)
        return Fraction(sum(values), len(values))

    work, after = mean(c[2] for c in calls), mean(c[3] for c in calls)
    usual = {d: mean(c[2] for c in calls if c[1] == d) for d in {c[1] for c in calls}}
    want = {}
    for name in {c[0] for c in calls}:
        own = [c for c in calls if c[0] == name]
        share = {d: Fraction(sum(c[1] == d for c in own), len(own)) - Fraction(sum(c[1] == d for c in calls), len(calls)) for d in usual}
        departments = {c[1] for c in own}
        parts = (mean(c[3] for c in own) - after, sum(share[d] * usual[d] for d in usual),
                 sum(Fraction(sum(c[1] == d for c in own), len(own)) * (mean(c[2] for c in own if c[1] == d) - usual[d])
                     for d in departments))
        length = mean(c[2] + c[3] for c in own)
        want[name] = (len(own), length, length - work - after, *parts)
    got = {r[0]: tuple(r)[1:] for r in reports.explain_call_length_by_center(spark, folder).collect()}
    assert got.keys() == want.keys()
    for name, values in want.items():
        assert got[name] == pytest.approx(tuple(map(float, values)), abs=1e-9)
        assert sum(got[name][3:]) == pytest.approx(got[name][2], abs=1e-9)
