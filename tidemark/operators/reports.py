"""Contact-centre reports over the current tables.

All joins here attach small dimension tables (centres, categories) to the
fact table.  Spark broadcasts a join side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution checks
the actual size again at run time; past the bound the join falls back to a
shuffle join (with skewed partitions split).  The dimensions here are tiny,
so the fact table is never shuffled for them.  Distinct counts are planned as two-level
aggregations (first per group and id, then per group), which pre-aggregate
map-side and so tolerate a hot centre or a hot id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import minutes_between_instants, minutes_between_wall_clock

PHONE = "phone"
UNKNOWN_DEPARTMENT = "Unknown"
CENTER_KEY = "contact_center_id"
CATEGORY_KEY = "category_id"

# The monthly summary's computed columns as SQL expressions over the star join.  The DataFrame summary and the catalog view
# are both made from them.  Channel is a grouping key, so the calls are the distinct ids of phone groups and 0 elsewhere.
SUMMARY_MONTH = "trunc(to_date(interaction_start), 'month')"
SUMMARY_LABELS = ("channel", "contact_center_name", "department")
SUMMARY_FIGURES = {
    "total_interactions": "count(DISTINCT interaction_id)",
    "total_calls": f"if(channel = '{PHONE}', count(DISTINCT interaction_id), 0L)",
    "total_call_duration": "bigint(sum(call_duration_minutes))",
}


def attach_centers(facts: DataFrame, centers: DataFrame) -> DataFrame:
    """Left-join centre names on exactly equal ids; nulls match nothing.

    A centre id held by two centre rows doubles its facts, as a plain left
    join does.
    """
    dim = centers.select(F.col(CENTER_KEY).alias("_cc_id"), "contact_center_name")
    return facts.join(dim, facts[CENTER_KEY] == dim["_cc_id"], "left").drop("_cc_id")


def attach_departments(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Left-join the department on equal category ids, 'Unknown' when missing."""
    dim = categories.select(F.col(CATEGORY_KEY).alias("_cat_id"), "department")
    joined = facts.join(dim, facts[CATEGORY_KEY] == dim["_cat_id"], "left").drop("_cat_id")
    return joined.withColumn("department", F.coalesce(F.col("department"), F.lit(UNKNOWN_DEPARTMENT)))


def star_join(facts: DataFrame, centers: DataFrame, categories: DataFrame) -> DataFrame:
    """Every fact row with its centre name and department (the summary's input)."""
    return attach_departments(attach_centers(facts, centers), categories)


def star_join_detail(facts: DataFrame, centers: DataFrame, categories: DataFrame) -> DataFrame:
    return star_join(facts, centers, categories).select(
        "interaction_id", "channel", CENTER_KEY, "contact_center_name", "department",
        "interaction_start", "call_duration_minutes",
    )


def support_summary(star: DataFrame) -> DataFrame:
    """One row per (month, channel, centre name, department).

    ``total_calls`` counts distinct phone ids, with a single distinct aggregation.
    """
    return star.groupBy(F.expr(SUMMARY_MONTH).alias("month"), *SUMMARY_LABELS).agg(
        *[F.expr(figure).alias(name) for name, figure in SUMMARY_FIGURES.items()])


def quarter_volume_by_center(summary: DataFrame, quarter: int = 1, year: int | None = None) -> DataFrame:
    """Interactions per centre name in the given calendar quarter of every year (or one year)."""
    rows = summary.where(F.quarter("month") == quarter)
    if year is not None:
        rows = rows.where(F.year("month") == year)
    label = F.concat(F.lit("Q"), F.quarter("month").cast("string"), F.lit(" "), F.year("month").cast("string"))
    return rows.groupBy(label.alias("quarter"), "contact_center_name").agg(
        F.sum("total_interactions").cast("bigint").alias("total_interactions")
    )


def rank_months(summary: DataFrame) -> DataFrame:
    """All months ranked by interaction volume; ties share a rank and leave a gap.

    The window has no partition, but it runs over one row per month.
    """
    totals = summary.groupBy("month").agg(F.sum("total_interactions").cast("bigint").alias("total_interactions"))
    rank = F.rank().over(Window.orderBy(F.desc("total_interactions"))).cast("int")
    return totals.withColumn("rank", rank).orderBy("rank", F.asc_nulls_last("month"))


def floor_ratio_cents(num: Column, den: Column) -> Column:
    """``num / den`` rounded down to two decimals, exactly, as decimal(18,2).

    Integer arithmetic avoids the binary rounding of a double quotient
    (23/20 must give 1.15, not 1.14).  Null when ``den`` is 0 or null.
    """
    scaled = num * F.lit(100)
    q = (scaled - F.pmod(scaled, den)) / den
    return F.when(den != 0, (q.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)"))


def rank_call_duration(summary: DataFrame) -> DataFrame:
    """Centres ranked by average phone-call length: call minutes over calls.

    The rank uses the unrounded ratio; names without a ratio rank last together.
    """
    phone = summary.where(F.col("channel") == PHONE)
    sums = phone.groupBy("contact_center_name").agg(
        F.sum("total_call_duration").alias("_minutes"), F.sum("total_calls").alias("_calls")
    )
    ratio = F.try_divide(F.col("_minutes").cast("double"), F.col("_calls").cast("double"))
    ranked = sums.withColumn("_ratio", F.when(F.col("_calls") != 0, ratio))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("_ratio"))).cast("int")
    return (
        ranked.select(
            "contact_center_name",
            floor_ratio_cents(F.col("_minutes"), F.col("_calls")).alias("avg_call_duration"),
            rank.alias("rank"),
        )
        .orderBy("rank", F.asc_nulls_last("contact_center_name"))
    )


def call_wrapup_detail(clean: DataFrame, center_id: str | None = None) -> DataFrame:
    """Phone calls with ``timediff``, the minutes from agent resolution to call end.

    Both times are local wall-clock values, so a gap across a daylight-saving
    change reads as an hour longer or shorter, as a wall clock shows it.
    """
    rows = clean.where(F.col("channel") == PHONE)
    if center_id is not None:
        rows = rows.where(F.col(CENTER_KEY) == center_id)
    gap = minutes_between_wall_clock(F.col("agent_resolution_timestamp"), F.col("interaction_end"))
    # Many calls last equally long; the row's hash lets their share of the sort spread over several tasks.
    return rows.withColumn("timediff", gap).orderBy(F.desc_nulls_last("call_duration_minutes"), F.xxhash64(*rows.columns))


def survey_gap_by_center(state_instants: DataFrame, centers: DataFrame) -> DataFrame:
    """Per centre: phone calls running past resolution versus calls carrying a rating."""
    phone = attach_centers(state_instants.where(F.col("channel") == PHONE), centers)
    gap = minutes_between_instants(F.col("agent_resolution_timestamp"), F.col("interaction_end"))
    per_id = phone.groupBy("contact_center_name", "interaction_id").agg(
        F.max(F.when(gap >= 1, 1).otherwise(0)).alias("_gap"),
        F.max(F.when(F.col("satisfaction_rating").isNotNull(), 1).otherwise(0)).alias("_rated"),
        F.sum(gap).alias("_gap_sum"),
        F.count(gap).alias("_gap_n"),
    )
    has_id = F.col("interaction_id").isNotNull()
    return per_id.groupBy("contact_center_name").agg(
        F.count("interaction_id").alias("calls"),
        F.count_if(has_id & (F.col("_gap") == 1)).alias("gap_calls"),
        F.count_if(has_id & (F.col("_rated") == 1)).alias("rated_calls"),
        F.try_divide(F.sum("_gap_sum").cast("double"), F.sum("_gap_n").cast("double")).alias("avg_gap_minutes"),
    )


def agent_work_time(state_instants: DataFrame, centers: DataFrame) -> DataFrame:
    """Per centre: agent work from call start to resolution, leaving out survey time."""
    phone = attach_centers(state_instants.where(F.col("channel") == PHONE), centers)
    work = (F.unix_micros("agent_resolution_timestamp") - F.unix_micros("interaction_start")) / F.lit(60_000_000.0)
    per_id = phone.groupBy("contact_center_name", "interaction_id").agg(
        F.sum(work).alias("_work_sum"), F.count(work).alias("_work_n")
    )
    return per_id.groupBy("contact_center_name").agg(
        F.count("interaction_id").alias("calls"),
        F.try_divide(F.sum("_work_sum"), F.sum("_work_n").cast("double")).alias("avg_work_minutes"),
    )


def department_quarter_volume(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("month").isNotNull())
    return rows.groupBy(
        F.year("month").alias("year"), F.quarter("month").alias("quarter"), "department"
    ).agg(
        F.sum("total_interactions").cast("bigint").alias("total_interactions"),
        F.sum("total_calls").cast("bigint").alias("total_calls"),
        F.sum("total_call_duration").cast("bigint").alias("total_call_duration"),
    )


def center_scorecard(summary: DataFrame) -> DataFrame:
    """Per centre and month: volume, calls, average call length and rank within the month."""
    rows = summary.where(F.col("month").isNotNull())
    phone_minutes = F.sum(F.when(F.col("channel") == PHONE, F.col("total_call_duration")))
    agg = rows.groupBy("month", "contact_center_name").agg(
        F.sum("total_interactions").cast("bigint").alias("interactions"),
        F.sum("total_calls").cast("bigint").alias("calls"),
        phone_minutes.alias("_phone_minutes"),
    )
    avg = F.when(F.col("calls") != 0, F.try_divide(F.col("_phone_minutes").cast("double"), F.col("calls").cast("double")))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("interactions"))).cast("int")
    return agg.select("month", "contact_center_name", "interactions", "calls",
                      avg.alias("avg_call_minutes"), rank.alias("rank_in_month"))


def explain_call_length(star_instants: DataFrame) -> DataFrame:
    """Per centre name: how its mean call length differs from that of all calls, in three parts that add up to the difference.

    ``after_part`` is time after the agent's resolution, such as surveys.  ``mix_part``
    is what the centre's departments would make of it if each took its usual working
    time, and ``work_part`` the rest: longer or shorter work than usual in the same
    departments.  Only calls with all three times count.  The calls are read once;
    everything after that works on one row per centre name and department.
    """
    start, resolution, end = (F.unix_micros(c) for c in ("interaction_start", "agent_resolution_timestamp", "interaction_end"))
    calls = star_instants.where(F.col("channel") == PHONE).select(
        "contact_center_name", "department", (resolution - start).alias("_work"), (end - resolution).alias("_after"))

    def minutes(micros: str) -> Column:
        return (F.sum(F.col(micros).cast("decimal(20,0)")).cast("double") / F.lit(60_000_000.0)).alias(micros)

    cells = calls.dropna(subset=["_work", "_after"]).groupBy("contact_center_name", "department").agg(
        F.count("*").alias("_n"), minutes("_work"), minutes("_after"))
    department = Window.partitionBy("department")
    usual = F.col("_n") * F.sum("_work").over(department) / F.sum("_n").over(department)
    centers = cells.withColumn("_usual", usual).groupBy("contact_center_name").agg(
        F.sum("_n").alias("calls"), *[F.sum(c).alias(c) for c in ("_work", "_after", "_usual")])

    def mean(total: str) -> Column:
        return F.col(total) / F.col("calls")

    def mean_of_all(total: str) -> Column:
        return F.sum(total).over(Window.partitionBy()) / F.sum("calls").over(Window.partitionBy())

    return centers.select(
        "contact_center_name", "calls", (mean("_work") + mean("_after")).alias("avg_minutes"),
        (mean("_work") + mean("_after") - mean_of_all("_work") - mean_of_all("_after")).alias("difference"),
        (mean("_after") - mean_of_all("_after")).alias("after_part"),
        (mean("_usual") - mean_of_all("_work")).alias("mix_part"),
        (mean("_work") - mean("_usual")).alias("work_part"))
