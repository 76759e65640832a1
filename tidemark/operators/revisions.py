"""The monthly summary over time: under the centre names of the day, how each run revised it, and totals that follow changes.

The first two join the facts with the centres' history (:mod:`tidemark.operators.history`),
a small dimension with a span of periods on every row.  Periods compare as whole
numbers; a row of the snapshot begins at 0 and a current one never ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import PERIOD
from tidemark.operators.history import VALID_FROM, VALID_TO, with_absences
from tidemark.operators.reports import CENTER_KEY, PHONE, SUMMARY_LABELS, SUMMARY_MONTH, attach_departments

_SNAPSHOT, _NEVER = 0, 2**31 - 1
_SINCE, _UNTIL = "_since", "_until"
CHANGES = ("interactions_change", "calls_change", "minutes_change")


def _span() -> tuple[Column, Column]:
    return (F.coalesce(F.col(VALID_FROM).cast("int"), F.lit(_SNAPSHOT)).alias(_SINCE),
            F.coalesce(F.col(VALID_TO).cast("int"), F.lit(_NEVER)).alias(_UNTIL))


def attach_centers_of_the_time(facts: DataFrame, center_history: DataFrame) -> DataFrame:
    """Left-join the centre names that held in the month of each fact's start; without a start, the current ones."""
    since, until = _span()
    names = center_history.select(F.col(CENTER_KEY).alias("_cc_id"), "contact_center_name", since, until)
    start = F.col("interaction_start")
    month = F.coalesce(F.year(start) * 100 + F.month(start), F.lit(_NEVER - 1))
    held = (F.col(CENTER_KEY) == F.col("_cc_id")) & (F.col(_SINCE) <= month) & (month < F.col(_UNTIL))
    return facts.join(names, held, "left").drop("_cc_id", _SINCE, _UNTIL)


def star_join_over_time(fact_history: DataFrame, center_history: DataFrame, categories: DataFrame) -> DataFrame:
    """Every row that the star join ever had, with the periods ``_since`` and ``_until`` between which it had it."""
    since, until = _span()
    facts = fact_history.select(*[c for c in fact_history.columns if c not in (VALID_FROM, VALID_TO)], since, until)
    known = center_history.where(F.col(CENTER_KEY).isNotNull()).select(CENTER_KEY, "contact_center_name", VALID_FROM, VALID_TO)
    names = with_absences(known, CENTER_KEY).select(
        F.col(CENTER_KEY).alias("_cc_id"), "contact_center_name", since.alias("_cc_since"), until.alias("_cc_until"))
    meet = (F.col(CENTER_KEY) == F.col("_cc_id")) & (F.col("_cc_since") < F.col(_UNTIL)) & (F.col(_SINCE) < F.col("_cc_until"))
    joined = facts.join(names, meet, "left").withColumns({
        _SINCE: F.greatest(_SINCE, "_cc_since"), _UNTIL: F.least(_UNTIL, "_cc_until")})
    return attach_departments(joined.drop("_cc_id", "_cc_since", "_cc_until"), categories)


def summary_revisions(star_over_time: DataFrame) -> DataFrame:
    """What each period added to and took from the figures of every summary group.

    A row counts once where its span begins and once, negated, where it ends.  An
    id counts in a group while any of its rows is there, so its running number of
    rows tells in which periods it came and went.  The work grows with the rows
    ever current, not with the number of periods times the rows.
    """
    minutes = F.coalesce(F.col("call_duration_minutes").cast("bigint"), F.lit(0))
    moves = F.explode(F.array_compact(F.array(
        F.struct(F.col(_SINCE).alias("at"), F.lit(1).alias("sign")),
        F.when(F.col(_UNTIL) < _NEVER, F.struct(F.col(_UNTIL).alias("at"), F.lit(-1).alias("sign"))))))
    labels = ["month", *SUMMARY_LABELS]
    moved = star_over_time.select(
        F.expr(SUMMARY_MONTH).alias("month"), *SUMMARY_LABELS, "interaction_id", minutes.alias("minutes"), moves.alias("move"))
    per_id = moved.groupBy(*labels, "interaction_id", "move.at").agg(
        F.sum("move.sign").alias("rows"), F.sum(F.col("move.sign") * F.col("minutes")).alias("minutes"))
    now = F.sum("rows").over(Window.partitionBy(*labels, "interaction_id").orderBy("at"))
    ids = F.when(F.col("interaction_id").isNull(), 0).otherwise((F.col("now") > 0).cast("int") - (F.col("now") > F.col("rows")).cast("int"))
    figures = per_id.withColumn("now", now).withColumn("ids", ids).where(F.col("at") > _SNAPSHOT).groupBy("at", *labels).agg(
        F.sum("ids").alias(CHANGES[0]), F.sum(F.when(F.col("channel") == PHONE, F.col("ids")).otherwise(0)).alias(CHANGES[1]),
        F.sum("minutes").alias(CHANGES[2]))
    return figures.where(" or ".join(f"{c} <> 0" for c in CHANGES)).select(
        F.format_string("%06d", "at").alias(PERIOD), *labels, *CHANGES)


def summary_totals(star: DataFrame, sign: int = 1) -> DataFrame:
    """Figures per summary group that add up over sets of rows without an id in common; negated to take rows away."""
    figures = {"rows": F.count("*"), "ids": F.count_distinct("interaction_id"), "timed": F.count("call_duration_minutes"),
               "minutes": F.coalesce(F.sum("call_duration_minutes").cast("bigint"), F.lit(0))}
    return star.groupBy(F.expr(SUMMARY_MONTH).alias("month"), *SUMMARY_LABELS).agg(
        *[(F.lit(sign) * f).cast("bigint").alias(name) for name, f in figures.items()])


def add_totals(totals: DataFrame) -> DataFrame:
    """One row for each group that still has rows."""
    return totals.groupBy("month", *SUMMARY_LABELS).agg(
        *[F.sum(c).alias(c) for c in ("rows", "ids", "timed", "minutes")]).where("rows > 0")


def summary_of_totals(totals: DataFrame) -> DataFrame:
    """The monthly summary that the totals stand for."""
    return totals.select(
        "month", *SUMMARY_LABELS, F.col("ids").alias("total_interactions"),
        F.when(F.col("channel") == PHONE, F.col("ids")).otherwise(0).alias("total_calls"),
        F.when(F.col("timed") > 0, F.col("minutes")).alias("total_call_duration"))
