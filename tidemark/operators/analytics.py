"""Analyses over the summary and the current facts: mixes, trends, top calls, percentiles.

Per-centre rankings and percentiles never sort a centre's raw rows in one
task.  They first count rows per (centre, duration), a map-side
pre-aggregation whose output is bounded by the number of distinct durations,
and run windows over those counts.  A centre holding a third of all calls
therefore costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import month_start
from tidemark.operators.reports import PHONE, attach_centers

NAME = "contact_center_name"


def monthly_by_center(summary: DataFrame) -> DataFrame:
    """Interactions per (centre name, month) over summary rows with a month."""
    return (
        summary.where(F.col("month").isNotNull())
        .groupBy(NAME, "month")
        .agg(F.sum("total_interactions").cast("bigint").alias("interactions"))
    )


def daily_volume_by_center(star: DataFrame) -> DataFrame:
    rows = star.where(F.col("interaction_start").isNotNull())
    day = F.to_date("interaction_start").alias("day")
    per_id = rows.groupBy(day, NAME, "interaction_id").agg(
        F.max(F.when(F.col("channel") == PHONE, 1).otherwise(0)).alias("_phone")
    )
    has_id = F.col("interaction_id").isNotNull()
    return per_id.groupBy("day", NAME).agg(
        F.count("interaction_id").alias("interactions"),
        F.count_if(has_id & (F.col("_phone") == 1)).alias("calls"),
    )


def hourly_arrival_profile(clean: DataFrame) -> DataFrame:
    """Interactions per local weekday (1 = Monday) and hour, with each cell's share.

    The overall distinct count comes from the same aggregation as a second
    grouping set, so no join with a one-row total is needed.
    """
    rows = clean.where(F.col("interaction_start").isNotNull()).select(
        (F.weekday("interaction_start") + 1).alias("weekday"),
        F.hour("interaction_start").alias("hour"),
        "interaction_id",
    )
    cells = rows.groupingSets([["weekday", "hour"], []], "weekday", "hour").agg(
        F.count_distinct("interaction_id").alias("interactions"),
        F.grouping_id().alias("_level"),
    )
    total = F.max(F.when(F.col("_level") != 0, F.col("interactions"))).over(Window.partitionBy(F.lit(1)))
    return (
        cells.withColumn("_total", total)
        .where(F.col("_level") == 0)
        .select(
            F.col("weekday").cast("int"),
            F.col("hour").cast("int"),
            "interactions",
            F.try_divide(F.col("interactions").cast("double"), F.col("_total").cast("double")).alias("share"),
        )
    )


def channel_mix_by_month(summary: DataFrame) -> DataFrame:
    agg = (
        summary.where(F.col("month").isNotNull())
        .groupBy("month", "channel")
        .agg(F.sum("total_interactions").cast("bigint").alias("interactions"))
    )
    month_total = F.sum("interactions").over(Window.partitionBy("month"))
    return agg.withColumn("share", F.try_divide(F.col("interactions").cast("double"), month_total.cast("double")))


def month_over_month_change(summary: DataFrame) -> DataFrame:
    monthly = monthly_by_center(summary)
    w = Window.partitionBy(NAME).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_value = F.lag("interactions").over(w)
    previous = F.when(prev_month == F.add_months(F.col("month"), -1), prev_value)
    return monthly.withColumn("previous", previous).withColumn("change", F.col("interactions") - F.col("previous"))


def busiest_month_per_center(summary: DataFrame) -> DataFrame:
    monthly = monthly_by_center(summary)
    top = F.max("interactions").over(Window.partitionBy(NAME))
    return monthly.withColumn("_top", top).where(F.col("interactions") == F.col("_top")).select(NAME, "month", "interactions")


def running_totals_by_center(summary: DataFrame) -> DataFrame:
    monthly = monthly_by_center(summary)
    w = (
        Window.partitionBy(NAME, F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("year_to_date", F.sum("interactions").over(w).cast("bigint"))


def _phone_durations(star: DataFrame) -> DataFrame:
    return star.where((F.col("channel") == PHONE) & F.col("call_duration_minutes").isNotNull())


def _duration_counts(star: DataFrame) -> DataFrame:
    """Rows per (centre name, duration): the bounded input of rankings and percentiles."""
    return _phone_durations(star).groupBy(NAME, "call_duration_minutes").agg(F.count("*").alias("_n"))


def longest_calls_per_center(star: DataFrame, k: int = 10) -> DataFrame:
    """Each centre's phone calls ranked by duration, rank <= k, ties at the cut kept.

    rank = 1 + rows of the same centre with a strictly greater duration.  The
    qualifying (centre, duration) pairs number at most k per centre and are
    joined back to the calls.
    """
    counts = _duration_counts(star)
    w = Window.partitionBy(NAME).orderBy(F.desc("call_duration_minutes"))
    greater = F.coalesce(
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    cut = counts.withColumn("rank", greater + 1).where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
    # At most k (centre, duration) pairs per centre: small, so Spark broadcasts it.
    cut = cut.select(F.col(NAME).alias("_name"), F.col("call_duration_minutes").alias("_d"), "rank")
    calls = _phone_durations(star)
    joined = calls.join(
        cut,
        calls[NAME].eqNullSafe(cut["_name"]) & (calls["call_duration_minutes"] == cut["_d"]),
        "inner",
    )
    return joined.select(NAME, "interaction_id", "call_duration_minutes", "rank")


def call_duration_percentiles(star: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the maximum, per centre.

    The p-th percentile is the smallest duration v such that at least p% of
    the centre's calls last at most v.
    """
    counts = _duration_counts(star)
    w = Window.partitionBy(NAME).orderBy("call_duration_minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_total", F.sum("_n").over(Window.partitionBy(NAME)))
    d = F.col("call_duration_minutes")
    return cum.groupBy(NAME).agg(
        F.max("_total").cast("bigint").alias("calls"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), d)).alias("p50"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_total") * 9, d)).alias("p90"),
        F.max(d).alias("max_minutes"),
    )


def approx_call_duration_quantiles(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per centre from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and task, so the
    cost does not grow with a centre's history; its rank error is about
    1/accuracy of the group size.
    """
    q = F.percentile_approx("call_duration_minutes", [0.5, 0.9], accuracy)
    return (
        _phone_durations(star)
        .groupBy(NAME)
        .agg(F.count("*").alias("calls"), q.alias("_q"))
        .select(NAME, "calls", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def approx_distinct_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct interactions per local month."""
    rows = clean.where(F.col("interaction_start").isNotNull())
    return rows.groupBy(month_start("interaction_start").alias("month")).agg(
        F.approx_count_distinct("interaction_id", rsd).cast("double").alias("distinct_estimate")
    )


def satisfaction_by_center(clean: DataFrame, centers: DataFrame) -> DataFrame:
    joined = attach_centers(clean, centers)
    rating = F.col("satisfaction_rating")
    return joined.groupBy(NAME).agg(
        F.count("*").alias("rows"),
        F.count(rating).alias("rated"),
        F.avg(rating).alias("avg_rating"),
    ).withColumn("rated_share", F.col("rated") / F.col("rows"))


def rating_distribution(clean: DataFrame, centers: DataFrame) -> DataFrame:
    joined = attach_centers(clean.where(F.col("satisfaction_rating").isNotNull()), centers)
    return joined.groupBy(NAME, "satisfaction_rating").agg(F.count("*").alias("rows"))


def change_impact_on_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (month, centre name): interactions before and after the changes, where they differ."""

    def totals(summary: DataFrame, name: str) -> DataFrame:
        return summary.groupBy("month", NAME).agg(F.sum("total_interactions").cast("bigint").alias(name))

    b = totals(before, "before").withColumnsRenamed({"month": "_b_month", NAME: "_b_name"})
    a = totals(after, "after")
    joined = a.join(b, a["month"].eqNullSafe(b["_b_month"]) & a[NAME].eqNullSafe(b["_b_name"]), "full")
    return (
        joined.select(
            F.coalesce("month", "_b_month").alias("month"),
            F.when(F.col("after").isNotNull(), F.col(NAME)).otherwise(F.col("_b_name")).alias(NAME),
            F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
            F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
        )
        .where(F.col("before") != F.col("after"))
        .withColumn("change", F.col("after") - F.col("before"))
    )


def volume_forecast_by_center(summary: DataFrame) -> DataFrame:
    """Next month's interactions per centre from a least-squares trend of its monthly history.

    The forecast month is the month after the latest month of the whole
    history.  Where one month gives no trend, the forecast is that month's volume.  Forecasts are never negative.
    """
    monthly = monthly_by_center(summary)
    x = F.months_between("month", F.lit("1970-01-01").cast("date")).cast("double")
    per_center = monthly.groupBy(NAME).agg(
        F.count("*").alias("history_months"),
        F.max("month").alias("_last_month"),
        F.max_by("interactions", "month").alias("last_month_interactions"),
        F.avg("interactions").alias("_mean"),
        F.regr_slope(F.col("interactions").cast("double"), x).alias("_slope"),
        F.regr_intercept(F.col("interactions").cast("double"), x).alias("_intercept"),
    )
    next_month = F.add_months(F.max("_last_month").over(Window.partitionBy(F.lit(1))), 1)
    nx = F.months_between(F.col("forecast_month"), F.lit("1970-01-01").cast("date")).cast("double")
    trend = F.col("_intercept") + F.col("_slope") * nx
    estimate = F.coalesce(trend, F.col("_mean"))
    return (
        per_center.withColumn("forecast_month", next_month)
        .withColumn("forecast_interactions", F.greatest(estimate, F.lit(0.0)))
        .select(NAME, "forecast_month", "history_months", "last_month_interactions", "forecast_interactions")
    )
