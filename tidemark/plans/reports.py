"""Runnable report jobs over a folder of landed tables.

The summary and everything built on it use the cleaned current state: the
interactions after all change files, with Eastern wall-clock times and
numeric ratings, joined to the current centres and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import analytics as an
from tidemark.operators import reports as rp
from tidemark.operators.rollups import monthly_sketches, roll_up_distinct
from tidemark.operators.cleaning import clean_table
from tidemark.plans.tables import CurrentTables
from tidemark.session import work_dir
from tidemark.sources.landed import read_landed_tables


def _current(spark: SparkSession, tables_dir: str) -> CurrentTables:
    return CurrentTables(read_landed_tables(spark, tables_dir))


def _star(current: CurrentTables) -> DataFrame:
    return rp.star_join(current.interactions, current.contact_centers, current.service_categories)


def _summary(current: CurrentTables) -> DataFrame:
    return rp.support_summary(_star(current))


def star_join_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir)
    return rp.star_join_detail(current.interactions, current.contact_centers, current.service_categories)


def support_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary per (month, channel, centre name, department)."""
    return _summary(_current(spark, tables_dir))


def quarter_volume_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.quarter_volume_by_center(_summary(_current(spark, tables_dir)))


def q1_2025_volume_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rp.quarter_volume_by_center(_summary(_current(spark, tables_dir)), quarter=1, year=2025)
    return rows.select("contact_center_name", "total_interactions")


def rank_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.rank_months(_summary(_current(spark, tables_dir)))


def rank_call_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.rank_call_duration(_summary(_current(spark, tables_dir)))


def call_wrapup_detail(spark: SparkSession, tables_dir: str, center_id: str | None = None) -> DataFrame:
    return rp.call_wrapup_detail(_current(spark, tables_dir).interactions, center_id)


def survey_gap_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir)
    return rp.survey_gap_by_center(current.interactions_instants, current.contact_centers)


def agent_work_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir)
    return rp.agent_work_time(current.interactions_instants, current.contact_centers)


def explain_call_length_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why a centre's phone calls are longer or shorter than average: time after resolution, departments or the work itself."""
    current = _current(spark, tables_dir)
    return rp.explain_call_length(
        rp.star_join(current.interactions_instants, current.contact_centers, current.service_categories))


def department_quarter_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.department_quarter_volume(_summary(_current(spark, tables_dir)))


def center_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.center_scorecard(_summary(_current(spark, tables_dir)))


def daily_volume_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.daily_volume_by_center(_star(_current(spark, tables_dir)))


def hourly_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_arrival_profile(_current(spark, tables_dir).interactions)


def channel_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.channel_mix_by_month(_summary(_current(spark, tables_dir)))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.month_over_month_change(_summary(_current(spark, tables_dir))).select(
        "contact_center_name", "month", "interactions", "previous", "change"
    )


def busiest_month_per_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.busiest_month_per_center(_summary(_current(spark, tables_dir)))


def running_totals_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.running_totals_by_center(_summary(_current(spark, tables_dir))).select(
        "contact_center_name", "month", "interactions", "year_to_date"
    )


def longest_calls_per_center(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return an.longest_calls_per_center(_star(_current(spark, tables_dir)), k)


def call_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.call_duration_percentiles(_star(_current(spark, tables_dir)))


def approx_call_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_call_duration_quantiles(_star(_current(spark, tables_dir)))


def approx_distinct_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_distinct_by_month(_current(spark, tables_dir).interactions)


def satisfaction_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir)
    return an.satisfaction_by_center(current.interactions, current.contact_centers)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir)
    return an.rating_distribution(current.interactions, current.contact_centers)


def change_impact_on_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly interactions per centre before and after the change files, where they differ."""
    current = _current(spark, tables_dir)
    snapshot = clean_table(current.landing.snapshots["interactions"], "interactions")
    before = rp.support_summary(rp.star_join(snapshot, current.contact_centers, current.service_categories))
    return an.change_impact_on_summary(before, _summary(current))


def volume_forecast_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.volume_forecast_by_center(_summary(_current(spark, tables_dir)))


def roll_up_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary per month and centre, then count distinct interactions per year, per centre and overall from them."""
    stored = f"{work_dir(spark, 'distinct-interactions')}/monthly.parquet"
    monthly_sketches(_current(spark, tables_dir).interactions).write.parquet(stored)
    return roll_up_distinct(spark.read.parquet(stored))
