"""CSV landings under declared column types."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tidemark.plans.jobs import run_job
from tidemark.sources.csv import landing_from_csv, load_declared, scan_landing_folders
from tidemark.sources.declared import NUMBER, TIME, WHOLE

TYPES = {"visits": {"id": WHOLE, "score": NUMBER, "seen": TIME}}


@pytest.fixture
def landing(tmp_path) -> str:
    """A made-up landing: text that looks like numbers, columns without values, cells of the wrong kind."""
    os.makedirs(tmp_path / "initial")
    os.makedirs(tmp_path / "delta")
    (tmp_path / "initial/visits.csv").write_text(
        "id,score,seen,notes,extra\n1,4,2025-01-05 10:00:00,007,\n2, 5,,008,NA\n9999999999999999999,five,2025-02-30 10:00:00,1,\n,4d,2025-01-05,2,\n")
    (tmp_path / "delta/visits_delta_202502.csv").write_text(
        "notes,seen,action,id,score\n1e5,2025-01-05T10:00:00-05:00,add,3,\ntrue,soon,update,2,2.5\n")
    (tmp_path / "delta/visits_delta_202503.csv").write_text("action,id,seen\nadd,x4,2025-01-05 25:00:00\n")
    return str(tmp_path)


def test_types_never_follow_the_values(spark, landing):
    scanned = scan_landing_folders(spark, landing, types=TYPES)
    assert scanned.snapshots["visits"].dtypes == [
        ("id", "bigint"), ("score", "double"), ("seen", "timestamp"), ("notes", "string"), ("extra", "string")]
    assert dict(scanned.change_rows["visits"].dtypes)["notes"] == "string"
    assert [r.notes for r in scanned.snapshots["visits"].collect()] == ["007", "008", "1", "2"]


def test_cells_that_do_not_fit_are_set_aside_with_their_file(spark, landing):
    out = tempfile.mkdtemp()
    first, second, third = "initial/visits.csv", "delta/visits_delta_202502.csv", "delta/visits_delta_202503.csv"
    wide = "9999999999999999999"
    assert set(map(tuple, load_declared(spark, landing, TYPES, out).collect())) == {
        (first, "id", wide, wide), (first, "score", wide, "five"), (first, "seen", wide, "2025-02-30 10:00:00"),
        (first, "score", None, "4d"), (first, "seen", None, "2025-01-05"), (second, "seen", "2", "soon"),
        (third, "id", "x4", "x4"), (third, "seen", "x4", "2025-01-05 25:00:00")}
    rows = spark.read.parquet(f"{out}/visits.parquet").collect()
    assert [(r.id, r.score, r.notes) for r in rows] == [(1, 4.0, "007"), (2, 5.0, "008"), (None, None, "1"), (None, None, "2")]
    assert spark.read.parquet(f"{out}/visits_changes.parquet").count() == 3


def test_the_job_runs_on_typed_tables(spark, landing):
    run = run_job(landing_from_csv(spark, landing, types=TYPES), tempfile.mkdtemp(), "parquet")
    rows = {r.id: r for r in spark.read.parquet(run.files["visits"]).collect() if r.id}
    assert rows[3].seen == dt.datetime(2025, 1, 5, 15) and rows[3].notes == "1e5" and rows[2].notes == "true"
