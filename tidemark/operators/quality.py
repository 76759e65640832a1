"""Key checks and change-file audits.

Checks only report: they never stop a run or remove rows.

Per-period validation does not replay the table once per period.  The state
after period p holds, for each key k, the upsert rows of k's last touched
period up to p, or its base rows when untouched.  So the row count, null-key
rows and repeated keys move only where a key is touched, by the difference
between its new and previous row counts.  Counting upserts per (key, period)
(a pre-aggregation), taking the previous count with ``lag`` over the key's
few touched periods (seeded from the base), and summing the differences per
period with a running total gives every period's figures in one pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import DELETE, IGNORED, UPSERT, action_kind, normalize_action, strip_whitespace
from tidemark.functions.time import local_wall_clock, minutes_between_instants, month_start, parse_instant
from tidemark.operators.changes import ACTION, PERIOD, SOURCE_FILE, valid_changes
from tidemark.operators.key_filters import KeyFilter

log = logging.getLogger("tidemark")

_K = "_check_key"


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null as one value): a map-side pre-aggregation."""
    return df.groupBy(F.col(key).alias(_K)).agg(F.count("*").alias("_n"))


def profile_of_counts(per_key: DataFrame) -> DataFrame:
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(_K).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
    )


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: ``row_count``, ``null_keys`` (rows with a null key), ``duplicate_keys``.

    ``duplicate_keys`` counts key values, null counted as one value, held by
    more than one row.  Counting per key first is a map-side pre-aggregation.
    """
    return profile_of_counts(key_counts(df, key))


def table_profiles(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``key_profile`` of several tables, one row per table with ``table_name`` first."""
    parts = [key_profile(df, keys[name]).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    return df.agg(F.count_if(F.col(key).isNull()).cast("bigint").alias("null_key_rows"))


def table_size(df: DataFrame, key: str) -> DataFrame:
    """``row_count``, ``distinct_keys`` (non-null) and ``null_keys`` of one table."""
    per_key = df.groupBy(F.col(key).alias(_K)).agg(F.count("*").alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(_K).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(_K).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, with ``row_count`` and ``distinct_rows``.

    Keys are first counted (cheap: one partial count per key and task); only
    rows of repeated keys, and of a few others, are then shuffled whole.
    """
    repeated = key_counts(df, key).where(F.col("_n") > 1)
    rows = KeyFilter(repeated, _K).candidates(df, key)
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return rows.groupBy(F.col(key).alias(key)).agg(
        F.count("*").alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows")
    ).where("row_count > 1")


def exact_duplicate_rows(rows: DataFrame, source: Column, key: str, compare: list[str]) -> DataFrame:
    """Whole rows repeated within one source, with their number of copies.

    Rows are equal when every compared column is equal, nulls equal to nulls.
    Grouping by the whole row pre-aggregates map-side, so even a large group
    of copies costs one row per task before the shuffle.
    """
    grouped = rows.groupBy(source.alias("source"), *[F.col(c) for c in compare]).agg(F.count("*").alias("copies"))
    return grouped.where(F.col("copies") > 1).select("source", key, "copies")


def normalized_actions(changes: DataFrame, key: str) -> DataFrame:
    action = normalize_action(F.col(ACTION))
    return changes.select(key, SOURCE_FILE, action.alias(ACTION), action_kind(action).alias("kind"))


def quarantined_changes(changes: DataFrame, key: str) -> DataFrame:
    """Change rows the replay ignores, with ``reason`` 'missing_action' or 'unknown_action'."""
    action = normalize_action(F.col(ACTION))
    reason = F.when(F.col(ACTION).isNull() | (strip_whitespace(F.col(ACTION)) == ""), F.lit("missing_action")).otherwise(
        F.lit("unknown_action")
    )
    return changes.where(action_kind(action) == IGNORED).select(
        key, SOURCE_FILE, F.col(ACTION).alias("action_raw"), reason.alias("reason")
    )


def change_activity(feed: DataFrame, key: str) -> DataFrame:
    """Per (period, kind): rows, distinct non-null keys, rows with a null key."""
    return feed.groupBy(PERIOD, action_kind(F.col(ACTION)).alias("kind")).agg(
        F.count("*").alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_key_rows"),
    )


def same_period_conflicts(feed: DataFrame, key: str) -> DataFrame:
    counts = valid_changes(feed).groupBy(PERIOD, key).agg(
        F.count_if(F.col("kind") == UPSERT).alias("upserts"),
        F.count_if(F.col("kind") == DELETE).alias("deletes"),
    )
    both = (F.col("upserts") > 0) & (F.col("deletes") > 0)
    return counts.where(both | (F.col("upserts") > 1)).withColumn(
        "resolution", F.when(both, F.lit("upsert_wins")).otherwise(F.lit("all_upserts_kept"))
    )


def changes_to_closed_months(feed: DataFrame, key: str, start_column: str = "interaction_start") -> DataFrame:
    """Upserts whose local start month lies before their file's period month."""
    upserts = feed.where(action_kind(F.col(ACTION)) == UPSERT).where(F.col(start_column).isNotNull())
    start_month = month_start(local_wall_clock(F.col(start_column)))
    period_month = F.to_date(F.concat(F.col(PERIOD), F.lit("01")), "yyyyMMdd")
    rows = upserts.select(key, PERIOD, start_month.alias("start_month"), period_month.alias("_period_month"))
    late = (F.year("_period_month") - F.year("start_month")) * 12 + (F.month("_period_month") - F.month("start_month"))
    return rows.where(F.col("start_month") < F.col("_period_month")).select(
        key, PERIOD, "start_month", late.cast("int").alias("months_late")
    )


def _key_period_steps(base_counts: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Per touched (key, period): upserts, deletes, and the key's row count before the period."""
    touched = valid_changes(feed).groupBy(F.col(key).alias("_touched_key"), F.col(PERIOD)).agg(
        F.count_if(F.col("kind") == UPSERT).alias("upserts"),
        F.count_if(F.col("kind") == DELETE).alias("deletes"),
    )
    joined = touched.join(base_counts, touched["_touched_key"].eqNullSafe(base_counts[_K]), "left")
    w = Window.partitionBy("_touched_key").orderBy(PERIOD)
    before = F.coalesce(F.lag("upserts").over(w), F.col("_n"), F.lit(0))
    return joined.select(F.col("_touched_key").alias(_K), PERIOD, "upserts", "deletes", before.alias("rows_before"))


def replay_validation(base: DataFrame, feed: DataFrame, key: str, periods: DataFrame) -> DataFrame:
    """After each period in ``periods``: ``row_count``, ``null_keys`` and ``duplicate_keys`` of the state.

    Periods apply in ascending order, each on the previous state.  Periods
    whose file holds no valid row (or no row at all) repeat the previous
    figures.
    """
    base_counts = key_counts(base, key)
    steps = _key_period_steps(base_counts, feed, key)
    is_null = F.col(_K).isNull()
    delta = steps.groupBy(PERIOD).agg(
        F.sum(F.col("upserts") - F.col("rows_before")).alias("_d_rows"),
        F.sum(F.when(is_null, F.col("upserts") - F.col("rows_before")).otherwise(0)).alias("_d_null"),
        F.sum((F.col("upserts") > 1).cast("int") - (F.col("rows_before") > 1).cast("int")).alias("_d_dup"),
    )
    start = profile_of_counts(base_counts).select(
        F.lit("").alias(PERIOD),
        F.col("row_count").alias("_d_rows"),
        F.col("null_keys").alias("_d_null"),
        F.col("duplicate_keys").alias("_d_dup"),
    )
    listed = periods.select(PERIOD, F.lit(0).alias("_d_rows"), F.lit(0).alias("_d_null"), F.lit(0).alias("_d_dup"))
    per_period = (
        start.unionByName(delta.join(periods.select(PERIOD), PERIOD, "left_semi"))
        .unionByName(listed)
        .groupBy(PERIOD)
        .agg(F.sum("_d_rows").alias("_d_rows"), F.sum("_d_null").alias("_d_null"), F.sum("_d_dup").alias("_d_dup"))
    )
    running = Window.orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.select(
        PERIOD,
        F.sum("_d_rows").over(running).cast("bigint").alias("row_count"),
        F.sum("_d_null").over(running).cast("bigint").alias("null_keys"),
        F.sum("_d_dup").over(running).cast("bigint").alias("duplicate_keys"),
    ).where(F.col(PERIOD) != "")


def key_change_log(base: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """What each period did to each key it touched: replaced, inserted, deleted or no-op."""
    steps = _key_period_steps(key_counts(base, key), feed, key)
    held = F.col("rows_before") > 0
    upserted = F.col("upserts") > 0
    outcome = (
        F.when(upserted & held, F.lit("replaced"))
        .when(upserted, F.lit("inserted"))
        .when(held, F.lit("deleted"))
        .otherwise(F.lit("no_op"))
    )
    return steps.select(F.col(_K).alias(key), PERIOD, "upserts", "deletes", outcome.alias("outcome"))


def warn_findings(validation_rows: list, table_column: str = "table_name") -> None:
    """Log one warning per period with null or repeated keys, and the validated count."""
    for r in validation_rows:
        name = getattr(r, table_column)
        if r.null_keys:
            log.warning("[%s] %s: %d rows with a null key", name, r.period, r.null_keys)
        if r.duplicate_keys:
            log.warning("[%s] %s: %d repeated key values", name, r.period, r.duplicate_keys)
        log.info("[%s] %s: validated %d rows", name, r.period, r.row_count)


def time_order_violations(state_instants: DataFrame) -> DataFrame:
    start, res, end = F.col("interaction_start"), F.col("agent_resolution_timestamp"), F.col("interaction_end")
    violation = (
        F.when(res < start, F.lit("resolution_before_start"))
        .when(end < res, F.lit("end_before_resolution"))
        .when(end < start, F.lit("end_before_start"))
    )
    return state_instants.select("interaction_id", "contact_center_id", violation.alias("violation")).where(
        F.col("violation").isNotNull()
    )


def duration_mismatch(state_instants: DataFrame) -> DataFrame:
    rows = state_instants.where(
        (F.col("channel") == "phone")
        & F.col("call_duration_minutes").isNotNull()
        & F.col("interaction_start").isNotNull()
        & F.col("interaction_end").isNotNull()
    )
    elapsed = minutes_between_instants(F.col("interaction_start"), F.col("interaction_end"))
    return rows.select("interaction_id", "call_duration_minutes", elapsed.alias("elapsed_minutes")).where(
        F.abs(F.col("call_duration_minutes") - F.col("elapsed_minutes")) > 1
    )


# The plain channel names the reports know.
STANDARD_CHANNELS = ("phone", "chat", "email", "sms")


def nonstandard_channels(state: DataFrame) -> DataFrame:
    standard = F.coalesce(F.col("channel").isin(*STANDARD_CHANNELS), F.lit(False))
    return state.where(~standard).groupBy("channel").agg(F.count("*").alias("rows"))


def orphan_facts(state: DataFrame, centers: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact rows whose centre or category id is null or matches no dimension key, per value."""
    def orphans(dim_name: str, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
        keys = dim.select(F.col(dim_col).alias("_dim_key")).where("_dim_key is not null").distinct()
        unmatched = state.join(keys, state[fact_col] == keys["_dim_key"], "left_anti")
        return unmatched.groupBy(F.lit(dim_name).alias("dimension"), F.col(fact_col).cast("string").alias("value")).agg(
            F.count("*").alias("rows")
        )

    return orphans("contact_center", "contact_center_id", centers, "contact_center_id").unionByName(
        orphans("category", "category_id", categories, "category_id")
    )


def centers_without_interactions(centers: DataFrame, state: DataFrame) -> DataFrame:
    used = state.select(F.col("contact_center_id").alias("_used")).where("_used is not null").distinct()
    return centers.join(used, centers["contact_center_id"] == used["_used"], "left_anti").select(
        "contact_center_id", "contact_center_name"
    )


def dimension_name_collisions(centers: DataFrame) -> DataFrame:
    """Centre names shared by several ids (the centre table is small and does not grow)."""
    rows = centers.where(F.col("contact_center_name").isNotNull() & F.col("contact_center_id").isNotNull())
    return (
        rows.groupBy("contact_center_name")
        .agg(F.sort_array(F.collect_set("contact_center_id")).alias("ids"))
        .withColumn("center_ids", F.size("ids").cast("bigint"))
        .where(F.col("center_ids") > 1)
        .select("contact_center_name", "center_ids", "ids")
    )


def change_latency(feed: DataFrame, routes: DataFrame, start_column: str = "interaction_start") -> DataFrame:
    """How long after the contact its change rows landed, per (period, kind).

    The landing time of a row is its file's ``modified_at`` from the listing
    (one row per file, so the join side stays small).  Rows without a start
    time are left out.
    """
    files = routes.select(F.col("path").alias("_latency_path"), F.col("modified_at").alias("_landed_at"))
    rows = valid_changes(feed).where(F.col(start_column).isNotNull())
    joined = rows.join(files, rows[SOURCE_FILE] == files["_latency_path"], "inner")
    days = (F.unix_micros("_landed_at") - F.unix_micros(parse_instant(F.col(start_column)))) / F.lit(86_400_000_000.0)
    return joined.groupBy(PERIOD, "kind").agg(
        F.count("*").alias("rows"),
        F.avg(days).alias("avg_days_late"),
        F.max(days).alias("max_days_late"),
        F.count_if(days > 30).alias("rows_over_30_days"),
    )
