"""Time conversion, rating coercion and the report rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numbers import coerce_number
from tidemark.functions.time import (
    local_wall_clock,
    minutes_between_instants,
    minutes_between_wall_clock,
    parse_instant,
)
from tidemark.operators import reports as rp
from tidemark.operators.cleaning import localize_times

TIMES = [
    ("2025-01-01 02:00:00", "2024-12-31 21:00:00"),
    ("2025-02-01 03:00:00", "2025-01-31 22:00:00"),
    ("2025-03-09 06:59:00", "2025-03-09 01:59:00"),
    ("2025-03-09 07:00:00", "2025-03-09 03:00:00"),
    ("2025-04-01 03:30:00", "2025-03-31 23:30:00"),
    ("2025-11-02 05:30:00", "2025-11-02 01:30:00"),
    ("2025-11-02 06:30:00", "2025-11-02 01:30:00"),
    ("2025-01-05T10:00:00+02:00", "2025-01-05 03:00:00"),
    ("2025-01-05T10:00:00-05:00", "2025-01-05 10:00:00"),
    ("2025-01-05T15:00:00Z", "2025-01-05 10:00:00"),
    ("2025-01-05T15:00:00+00:00", "2025-01-05 10:00:00"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_eastern_wall_clock_does_not_depend_on_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES] + [(None,)], "t string")
        got = [r[0] for r in df.select(F.date_format(local_wall_clock(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
        assert got == [e for _, e in TIMES] + [None]
        instants = df.select(F.unix_seconds(parse_instant(F.col("t")))).collect()
        assert instants[-2][0] == int(dt.datetime(2025, 1, 5, 15, tzinfo=dt.timezone.utc).timestamp())
        assert instants[7][0] == int(dt.datetime(2025, 1, 5, 8, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_unparseable_time_text_raises(spark):
    df = spark.createDataFrame([("yesterday",)], "t string")
    with pytest.raises(Exception):
        df.select(local_wall_clock(F.col("t"))).collect()


def test_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [("2025-01-01 10:00:50", "2025-01-01 10:01:10"), ("2025-01-01 10:02:20", "2025-01-01 10:00:50"),
         ("2025-01-01 10:00:00", None)],
        "a string, b string",
    )
    wall = df.select(minutes_between_wall_clock(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")))
    assert [r[0] for r in wall.collect()] == [0, -1, None]
    inst = df.select(minutes_between_instants(parse_instant(F.col("a")), parse_instant(F.col("b"))))
    assert [r[0] for r in inst.collect()] == [0, -1, None]


def test_rating_coercion(spark):
    # Made-up survey answers as typed.
    answers = ["4", "4.0", " 5", "2.5", "-1", "12", "n/a", "N/A", "", "NaN", "five", "4d", "4.", ".5", "1_0", None]
    df = spark.createDataFrame([(a,) for a in answers], "a string")
    got = [r[0] for r in df.select(coerce_number(F.col("a"))).collect()]
    assert got == [4.0, 4.0, 5.0, 2.5, -1.0, 12.0] + [None] * 10


def test_cents_are_floored_exactly(spark):
    df = spark.createDataFrame([(140, 11), (23, 20), (20, 3), (-7, 2), (5, 0), (None, 3)], "m long, c long")
    got = [r[0] for r in df.select(rp.floor_ratio_cents(F.col("m"), F.col("c"))).collect()]
    assert got == [Decimal("12.72"), Decimal("1.15"), Decimal("6.66"), Decimal("-3.50"), None, None]


# Centres, categories and interactions made up for the test.
CENTERS = [("CC1", "North"), ("CC2", "South")]
CATEGORIES = [("K1", "Billing"), ("K2", None)]
FACTS = [
    ("I1", "phone", "CC1", "K1", "2025-01-15 15:00:00", 10),
    ("I2", "phone", "CC1", "K1", "2025-02-01 03:00:00", 5),
    ("I3", "phone", "CC1", "K2", "2025-02-10 15:00:00", 5),
    ("I4", "chat", "CC2", "K9", "2025-02-11 15:00:00", None),
    ("I5", "phone", "CC2", "K1", "2025-03-05 15:00:00", 4),
    ("I5", "phone", "CC2", "K1", "2025-03-05 15:00:00", 4),
    ("I6", "phone", "CC9", "K1", "2025-01-01 02:00:00", 3),
    ("I7", "phone", "CC2", "K1", "2025-03-06 15:00:00", None),
]


@pytest.fixture(scope="module")
def summary(spark):
    facts = spark.createDataFrame(
        FACTS,
        "interaction_id string, channel string, contact_center_id string, category_id string, "
        "interaction_start string, call_duration_minutes long",
    )
    centers = spark.createDataFrame(CENTERS, "contact_center_id string, contact_center_name string")
    categories = spark.createDataFrame(CATEGORIES, "category_id string, department string")
    clean = localize_times(facts)
    return rp.support_summary(rp.star_join(clean, centers, categories))


def test_golden_summary(summary):
    got = sorted((tuple(r) for r in summary.collect()), key=str)
    want = sorted([
        (dt.date(2024, 12, 1), "phone", None, "Billing", 1, 1, 3),
        (dt.date(2025, 1, 1), "phone", "North", "Billing", 2, 2, 15),
        (dt.date(2025, 2, 1), "chat", "South", "Unknown", 1, 0, None),
        (dt.date(2025, 2, 1), "phone", "North", "Unknown", 1, 1, 5),
        (dt.date(2025, 3, 1), "phone", "South", "Billing", 2, 2, 8),
    ], key=str)
    assert got == want


def test_golden_questions(summary):
    q1 = {(r.quarter, r.contact_center_name): r.total_interactions for r in rp.quarter_volume_by_center(summary).collect()}
    assert q1 == {("Q1 2025", "North"): 3, ("Q1 2025", "South"): 3}
    months = [(r.month, r.total_interactions, r.rank) for r in rp.rank_months(summary).collect()]
    assert months == [
        (dt.date(2025, 1, 1), 2, 1), (dt.date(2025, 2, 1), 2, 1), (dt.date(2025, 3, 1), 2, 1), (dt.date(2024, 12, 1), 1, 4),
    ]
    calls = [(r.contact_center_name, r.avg_call_duration, r.rank) for r in rp.rank_call_duration(summary).collect()]
    assert calls == [("North", Decimal("6.66"), 1), ("South", Decimal("4.00"), 2), (None, Decimal("3.00"), 3)]
