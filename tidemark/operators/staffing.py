"""How many calls are open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import EASTERN

_DAY_MICROS = 86_400_000_000


def _local_day(instant: Column, zone: str) -> Column:
    """Days from 1970-01-01 to the instant's calendar date in the zone."""
    return F.floor(F.unix_micros(F.from_utc_timestamp(instant, zone)) / F.lit(_DAY_MICROS)).cast("int")


def _day_begin(day: Column, zone: str) -> Column:
    """The instant at which a calendar date begins in the zone."""
    return F.to_utc_timestamp(F.timestamp_micros(day.cast("bigint") * F.lit(_DAY_MICROS)), zone)


def peak_open_calls(calls: DataFrame, group: str, start: str, end: str, zone: str = EASTERN) -> DataFrame:
    """Per group and local day the most calls open at one instant (``peak``), and the first such instant.

    A call is open from ``start``, included, to ``end``, excluded; calls without
    both or with an end not after the start are left out.  Each call is cut at
    midnight, and calls that start or end at the same instant are counted
    together first, so a window holds the instants of one day only.
    """
    last = _local_day(F.timestamp_micros(F.unix_micros(end) - 1), zone)
    days = calls.where(F.col(start) < F.col(end)).select(
        group, F.col(start).alias("start"), F.col(end).alias("end"),
        F.explode(F.sequence(_local_day(F.col(start), zone), last)).alias("day"))
    begin, finish = _day_begin(F.col("day"), zone), _day_begin(F.col("day") + 1, zone)
    steps = days.select(group, "day", F.explode(F.array(
        F.struct(F.greatest("start", begin).alias("at"), F.lit(1).alias("step")),
        F.struct(F.least("end", finish).alias("at"), F.lit(-1).alias("step")))).alias("s"))
    steps = steps.groupBy(group, "day", "s.at").agg(F.sum("s.step").alias("step"))
    so_far = Window.partitionBy(group, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = steps.withColumn("open", F.sum("step").over(so_far)).groupBy(group, "day").agg(
        F.max(F.struct("open", (-F.unix_micros("at")).alias("sooner"))).alias("top"))
    return top.select(group, F.date_from_unix_date("day").alias("day"), F.col("top.open").alias("peak"),
                      F.timestamp_micros(-F.col("top.sooner")).alias("peak_start"))
