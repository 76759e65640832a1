"""Distinct counts that add up: one small mergeable summary per month and centre.

A count of distinct ids per month cannot be summed, as an id can appear in
several months.  A sketch can: merging the sketches of any months and centres
gives the estimate for all of them together, in any order and however often a
row repeats, without reading the interactions again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import month_start

KEY = "interaction_id"
CENTER = "contact_center_id"
SKETCH_BITS = 14  # 16,384 registers: a standard error under 1 percent, at most 16 KB a sketch


def monthly_sketches(interactions: DataFrame) -> DataFrame:
    """``month``, ``contact_center_id`` and the sketch of the interactions that started then; rows without a start or id are left out."""
    rows = interactions.where(F.col("interaction_start").isNotNull() & F.col(KEY).isNotNull())
    return rows.groupBy(month_start("interaction_start").alias("month"), CENTER).agg(
        F.hll_sketch_agg(KEY, F.lit(SKETCH_BITS)).alias("interactions"))


def roll_up_distinct(sketches: DataFrame) -> DataFrame:
    """Estimated distinct interactions per calendar year, per centre and overall, from the monthly sketches alone."""
    year, center = F.year("month").alias("year"), F.col(CENTER)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("interactions")).cast("double").alias("distinct_estimate")
    levels = {"year": [year], "center": [center], "all": []}
    parts = []
    for level, groups in levels.items():
        # An empty grouping would give a row for no sketches at all.
        counted = sketches.groupBy(F.lit(level).alias("level"), *groups).agg(estimate)
        parts.append(counted.select(
            "level", (F.col("year") if level == "year" else F.lit(None)).cast("int").alias("year"),
            (F.col(CENTER) if level == "center" else F.lit(None)).cast("string").alias(CENTER), "distinct_estimate"))
    return reduce(DataFrame.unionByName, parts)
