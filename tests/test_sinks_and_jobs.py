"""File and catalog sinks, the whole job on a small landing, and CSV landings with drift."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import reports as rp
from tidemark.plans.jobs import apply_new_periods, run_job, store_state
from tidemark.plans.tables import CurrentTables
from tidemark.sinks.catalog import create_report_view, ensure_database, only_run
from tidemark.sinks.files import read_table, write_table
from tidemark.sources.csv import landing_from_csv, read_csv_text, scan_landing_folders
from tidemark.sources.landed import read_landed_tables

# Made-up note texts exercising the CSV and JSON round trips.
ODD_TEXT = ["plain", "comma, inside", 'say "hi"', "two\nlines", "  padded  ", "naïve café ✓", "", None]


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"tidemark-{name}-")


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_file_round_trip_keeps_rows_and_types(spark, fmt):
    rows = [(i, t, dt.datetime(2025, 1, 31, 22, 0, i), float(i) if i % 2 else None) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "id long, notes string, ts timestamp_ntz, rating double")
    path = os.path.join(fresh("sink"), f"t.{fmt}")
    write_table(df, path, fmt)
    back = read_table(spark, path, fmt, df.schema)
    assert back.schema == df.schema
    got = Counter(tuple(r) for r in back.collect())
    want = Counter(tuple(r) for r in df.collect())
    assert got == want
    if fmt == "csv":
        lines = [r[0] for r in spark.read.text(path).where(F.col("value").contains("2025-01-31")).collect()]
        assert lines and all(re.search(r"2025-01-31 22:00:0[0-9]", x) and "T22" not in x for x in lines)
    if fmt == "json":
        text = " ".join(r[0] for r in spark.read.text(path).collect())
        assert '"rating":null' in text and "2025-01-31 22:00:00" in text


def test_json_files_take_a_fraction_of_their_text(spark):
    df = spark.range(5000).select("id", F.concat(F.lit("call number "), "id").alias("notes"), F.lit(None).cast("double").alias("rating"))
    path = os.path.join(fresh("sink"), "t.json")
    write_table(df, path, "json")
    text = spark.read.text(path).agg(F.sum(F.length("value") + 1)).first()[0]
    stored = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
    assert stored < text / 3
    assert sorted(read_table(spark, path, "json", df.schema).collect()) == sorted(df.collect())


def test_unknown_format_is_rejected_before_work(spark):
    with pytest.raises(ValueError):
        run_job(None, fresh("out"), "xml")


def write_landing(spark, root: str) -> None:
    """A tiny landed-table folder: two snapshots, change rows and the listing (all made up for the test)."""
    interactions = [
        (1, "phone", "CC1", 1, "2025-01-15 15:00:00", "2025-01-15 15:00:00", "2025-01-15 15:10:00", "2025-01-15 15:15:00", 15, "5", "a"),
        (2, "chat", "CC2", 2, "2025-02-01 03:00:00", "2025-02-01 03:00:00", "2025-02-01 03:05:00", "2025-02-01 03:05:00", 0, None, None),
        (2, "chat", "CC2", 2, "2025-02-01 03:00:00", "2025-02-01 03:00:00", "2025-02-01 03:05:00", "2025-02-01 03:05:00", 0, None, None),
        (None, "email", "CC1", 9, "2025-03-01 12:00:00", "2025-03-01 12:00:00", None, None, None, "n/a", "x"),
    ]
    cols = ("interaction_id bigint, channel string, contact_center_id string, category_id bigint, timestamp string, "
            "interaction_start string, agent_resolution_timestamp string, interaction_end string, "
            "call_duration_minutes bigint, satisfaction_rating string, notes string")
    spark.createDataFrame(interactions, cols).write.parquet(f"{root}/interactions.parquet")
    changes = [
        (1, " Update ", "phone", "CC1", 1, "2025-01-15 15:00:00", "2025-01-15 15:00:00", "2025-01-15 15:10:00",
         "2025-01-15 15:16:00", 16, " 4", "b", None, "delta/interactions_delta_202502.csv"),
        (2, "delete", None, None, None, None, None, None, None, None, None, None, None, "delta/interactions_delta_202502.csv"),
        (3, "add", "phone", "CC2", 1, "2025-03-02 12:00:00", "2025-03-02 12:00:00", "2025-03-02 12:04:00",
         "2025-03-02 12:04:00", 4, None, None, "q1", "delta/interactions_delta_202503.csv"),
        (1, "noop", "phone", "CC1", 1, None, None, None, None, 99, None, None, None, "delta/interactions_delta_202503.csv"),
    ]
    ccols = ("interaction_id bigint, action string, channel string, contact_center_id string, category_id bigint, "
             "timestamp string, interaction_start string, agent_resolution_timestamp string, interaction_end string, "
             "call_duration_minutes bigint, satisfaction_rating string, notes string, queue string, source_file string")
    spark.createDataFrame(changes, ccols).write.parquet(f"{root}/interaction_changes.parquet")
    spark.createDataFrame([("CC1", "North", "NE", 10), ("CC2", "South", None, 5)],
                          "contact_center_id string, contact_center_name string, site_region string, seats bigint"
                          ).write.parquet(f"{root}/contact_centers.parquet")
    spark.createDataFrame([], "contact_center_id string, action string, contact_center_name string, site_region string, "
                              "seats bigint, opened_on string, source_file string").write.parquet(f"{root}/center_changes.parquet")
    spark.createDataFrame([(1, "Billing", "Invoices"), (2, None, "Chat")],
                          "category_id bigint, department string, category_name string").write.parquet(
        f"{root}/service_categories.parquet")
    t = dt.datetime(2025, 4, 1)
    inter_header = [c.split()[0] for c in cols.split(", ")]
    listing = [
        ("initial/interactions.csv", 1, t, inter_header),
        ("initial/contact_centers.csv", 1, t, ["contact_center_id", "contact_center_name", "site_region", "seats"]),
        ("initial/service_categories.csv", 1, t, ["category_id", "department", "category_name"]),
        ("initial/readme.txt", 1, t, None),
        ("delta/interactions_delta_202502.csv", 1, t, inter_header + ["action"]),
        ("delta/interactions_delta_202503.csv", 1, t, ["action"] + inter_header + ["queue"]),
        ("delta/agents_delta_202503.csv", 1, t, ["agent_id", "action"]),
    ]
    spark.createDataFrame(listing, "path string, size_bytes bigint, modified_at timestamp, header array<string>"
                          ).write.parquet(f"{root}/landing_files.parquet")


@pytest.fixture(scope="module")
def small_landing(spark):
    root = fresh("landing")
    write_landing(spark, root)
    return root


def test_whole_job_writes_cleaned_sorted_tables(spark, small_landing):
    out = fresh("job-out")
    run = run_job(read_landed_tables(spark, small_landing), out, "csv")
    assert sorted(run.files) == ["contact_centers", "interactions", "service_categories"]
    back = read_table(spark, run.files["interactions"], "csv", run.tables["interactions"].schema)
    ids = [r.interaction_id for r in back.collect()]
    assert ids == [1, 3, None]
    one = back.where("interaction_id = 1").first()
    assert one.satisfaction_rating == 4.0 and one.call_duration_minutes == 16
    assert one.interaction_start == dt.datetime(2025, 1, 15, 10, 0)
    three = back.where("interaction_id = 3").first()
    assert three.queue == "q1"
    assert sorted((r.period, r.row_count, r.null_keys, r.duplicate_keys) for r in run.validation
                  if r.table_name == "interactions") == [("202502", 2, 1, 0), ("202503", 3, 1, 0)]
    assert spark.read.parquet(f"{out}/_quarantine/interactions.parquet").count() == 1


def test_selected_periods_are_not_cumulative(spark, small_landing):
    current = CurrentTables(read_landed_tables(spark, small_landing), periods=" 202503, 202507,202503")
    got = Counter((r.interaction_id, r.call_duration_minutes) for r in current.raw("interactions").collect())
    assert got == Counter({(1, 15): 1, (2, 0): 2, (None, None): 1, (3, 4): 1})


def test_rerun_replaces_every_output(spark, small_landing):
    out = fresh("rerun")
    landing = read_landed_tables(spark, small_landing)
    write_table(landing.snapshots["interactions"].limit(1), f"{out}/interactions.parquet", "parquet")
    run_job(landing, out, "parquet")
    run_job(landing, out, "parquet")
    assert spark.read.parquet(f"{out}/interactions.parquet").count() == 3


def test_catalog_overwrite_and_append(spark, small_landing):
    landing = read_landed_tables(spark, small_landing)
    db = "tidemark_test_catalog"
    run_job(landing, catalog_db=db, catalog_location=fresh("db"))
    run_job(landing, catalog_db=db)
    assert spark.table(f"{db}.interactions").count() == 3
    run_job(landing, catalog_db=db, mode="append")
    assert spark.table(f"{db}.interactions").count() == 6
    run_job(landing, catalog_db=db)
    view = create_report_view(spark, db)
    from_view = Counter(tuple(r) for r in spark.table(view).collect())
    current = CurrentTables(landing)
    star = rp.star_join(current.interactions, current.contact_centers, current.service_categories)
    assert from_view == Counter(tuple(r) for r in rp.support_summary(star).collect())


def test_incremental_apply_equals_full_replay(spark, small_landing):
    landing = read_landed_tables(spark, small_landing)
    store = fresh("store")
    store_state(CurrentTables(landing, periods="202502").raw("interactions"), store, "202502")
    first = apply_new_periods(landing, store)
    full = CurrentTables(landing).raw("interactions")
    assert Counter(tuple(r) for r in first.collect()) == Counter(tuple(r) for r in full.collect())
    again = apply_new_periods(landing, store)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in full.collect())


def write_csv(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_landing_reads_each_file_by_its_header(spark):
    root = fresh("csv-landing")
    os.makedirs(f"{root}/initial/sub")
    os.makedirs(f"{root}/delta")
    write_csv(f"{root}/initial/t.csv", 'k,v,n\nA,"x, y",1\nB,NA,2\nC," pad ",\n')
    write_csv(f"{root}/initial/notes.txt", "not a table\n")
    write_csv(f"{root}/initial/UPPER.CSV", "k\nZ\n")
    write_csv(f"{root}/initial/sub/t2.csv", "k\nZ\n")
    write_csv(f"{root}/delta/t_delta_202502.csv", 'v,action,k\n"say ""hi""",add,D\n,delete,A\n')
    write_csv(f"{root}/delta/t_delta_202503.csv", "action,k,n,extra\nupdate,B,2.5,e\n")
    write_csv(f"{root}/delta/t_delta_202504.csv", "k,v,n,action\n")
    write_csv(f"{root}/delta/other_delta_202502.csv", "x,action\n1,add\n")
    scanned = scan_landing_folders(spark, root)
    assert sorted(scanned.snapshots) == ["t"]
    assert dict(scanned.snapshots["t"].dtypes)["n"] == "double"
    assert sorted(scanned.change_rows) == ["t"]
    rows = {r.k: r for r in scanned.change_rows["t"].collect()}
    assert rows["D"].v == 'say "hi"' and rows["D"].action == "add"
    assert rows["B"].n == 2.5 and rows["B"].extra == "e" and rows["B"].v is None
    landing = landing_from_csv(spark, root)
    state = Counter(tuple(r) for r in CurrentTables(landing).raw("t").collect())
    assert state == Counter({("B", None, 2.5, "e"): 1, ("C", " pad ", None, None): 1, ("D", 'say "hi"', None, None): 1})
    assert read_csv_text(spark, f"{root}/initial/t.csv").columns == ["k", "v", "n"]


def test_incremental_apply_on_a_bucketed_catalog_store(spark, small_landing):
    from tidemark.plans.jobs import CatalogStateStore

    landing = read_landed_tables(spark, small_landing)
    store = CatalogStateStore(spark, "tidemark_test_state", "interactions", "interaction_id", buckets=4,
                              location=fresh("state-db"))
    store.write(CurrentTables(landing, periods="202502").raw("interactions"), "202502")
    assert store.last_applied() == "202502"
    result = apply_new_periods(landing, store)
    assert store.last_applied() == "202503"
    full = CurrentTables(landing).raw("interactions")
    assert Counter(tuple(r) for r in result.collect()) == Counter(tuple(r) for r in full.collect())


def test_scan_csv_maps_null_tokens_and_infers_types(spark):
    root = fresh("scan-csv")
    # A small made-up file with missing-value tokens, padding and mixed numbers.
    write_csv(f"{root}/t.csv", "id,score,flag,label\n1,4.5,true, a \n2,NA,False,n/a\n3,7,,x\n")
    from tidemark.sources.csv import scan_csv

    df = scan_csv(spark, f"{root}/t.csv")
    assert df.dtypes == [("id", "bigint"), ("score", "double"), ("flag", "boolean"), ("label", "string")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 4.5, True, " a "), (2, None, False, None), (3, 7.0, None, "x")]


def test_job_from_csv_snapshots_alone_and_rejected_change_file(spark):
    root, out = fresh("csv-landing"), fresh("csv-out")
    os.makedirs(f"{root}/initial")
    os.makedirs(f"{root}/delta")
    with open(f"{root}/initial/things.csv", "w") as f:
        f.write("id,label\n2,b\n1,a\n12345678901234567890,long\n")
    run = run_job(landing_from_csv(spark, root), out, "parquet")
    assert run.validation == []
    assert sorted(map(tuple, spark.read.parquet(run.files["things"]).collect())) == [
        ("1", "a"), ("12345678901234567890", "long"), ("2", "b")]
    with open(f"{root}/delta/things_delta_202502.csv", "w") as f:
        f.write("id,label\n1,z\n")
    with pytest.raises(ValueError, match="things_delta_202502.csv"):
        landing_from_csv(spark, root)


def test_date_text_is_midnight_utc(spark):
    from tidemark.functions.time import utc_wall_clock

    row = spark.createDataFrame([("2025-01-05",)], "t string").select(utc_wall_clock("t")).first()
    assert row[0] == dt.datetime(2025, 1, 5)


def test_a_second_run_on_a_database_is_refused(spark):
    db = "tidemark_test_guard"
    ensure_database(spark, db, fresh("guard"))
    with only_run(spark, db):
        with pytest.raises(RuntimeError, match="another run"), only_run(spark, db):
            pass
    with only_run(spark, db):
        pass


def test_a_record_over_two_lines_needs_the_multiline_option(spark):
    path = fresh("lines") + ".csv"
    with open(path, "w") as f:
        f.write('k,v,n\n1,"made up\ntext",2\n3,x,4\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_text(spark, path).select("k").collect()
    assert [r.v for r in read_csv_text(spark, path, multiline=True).collect()] == ["made up\ntext", "x"]
