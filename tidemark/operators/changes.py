"""Change-file replay: deletes, upserts, one period, many periods.

Replay rule (for one table and its key):

* only change rows whose normalised action is ``add``, ``update`` (upserts) or
  ``delete`` count; every other row is ignored;
* for each key, let P be the greatest period holding a valid row for it; a key
  with no P keeps all its base rows, duplicates included;
* otherwise all base rows of the key go, and every upsert row of the key in P
  comes in, exact repeats included (none if P holds only deletes);
* keys compare null-safely: a missing key matches a missing key.

Because an upsert replaces whole rows, only a key's last touched period
matters.  That turns a period-by-period fold into one pass:

1. aggregate valid change rows to ``(key, last period)``: a partial
   (map-side) aggregation, so a hot key costs one row per map task;
2. keep the base rows whose key is not in that aggregate: a plain equi
   anti-join on non-null keys (so a base stored bucketed by key joins
   without being shuffled), then a broadcast anti-join against the at most
   one aggregate row of the null key;
3. add the upsert rows of each key's last period (a semi-join of the change
   rows with the aggregate, null-safe).

The base is scanned once and shuffled at most once.  Adaptive execution
splits skewed join partitions, so a key holding a large share of the rows
does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import DELETE, IGNORED, UPSERT, action_kind, normalize_action
from tidemark.operators.key_filters import KeyFilter
from tidemark.sources.listing import CHANGE_FOLDER, change_period_of, change_table_of

ACTION = "action"
SOURCE_FILE = "source_file"
PERIOD = "period"

# Columns a change feed carries besides the table's own columns.
FEED_COLUMNS = (ACTION, SOURCE_FILE, PERIOD)

_KEY = "_replay_key"
_FIRST, _LAST = "_replay_first", "_replay_last"
_ROW_PERIOD = "_replay_period"
_NULL_TOUCHED = "_replay_null_touched"


def require_action_column(changes: DataFrame, action: str = ACTION) -> None:
    """A change file without an action column cannot be applied."""
    if action not in changes.columns:
        raise ValueError(f"change rows must contain an '{action}' column")


def change_feed(
    changes: DataFrame,
    table: str,
    headers: dict[str, list[str] | None] | None = None,
    folder: str = CHANGE_FOLDER,
    files: list[str] | None = None,
) -> DataFrame:
    """Change rows of one table, tagged with ``period`` and a normalised ``action``.

    ``changes`` holds raw change rows with ``source_file`` (the file's path in
    the landing folder) and the free-text ``action``.  Rows are kept when their
    file routes to ``table``.  ``headers`` maps change-file paths to their
    header; a column missing from a file's header is null in that file's rows,
    so files are matched to columns by name whatever their header order.  The
    mask is a plain expression over ``source_file`` (one entry per file), so it
    needs no join.  ``files`` (the table's change files from the listing)
    becomes an ``IN`` filter on ``source_file``, which reaches the scan as a
    pushed filter and prunes partitions of a change table partitioned by file.
    """
    require_action_column(changes)
    path = F.col(SOURCE_FILE)
    if files is not None:
        changes = changes.where(path.isin(*files))
    feed = changes.where(change_table_of(path, folder) == F.lit(table))
    data_cols = [c for c in changes.columns if c not in (ACTION, SOURCE_FILE)]

    def value(c: str) -> Column:
        lacking = sorted(p for p, h in (headers or {}).items() if h is not None and c not in h)
        return F.when(~path.isin(*lacking), F.col(c)).alias(c) if lacking else F.col(c)

    return feed.select(
        *[value(c) for c in data_cols],
        F.col(SOURCE_FILE),
        change_period_of(path, folder).alias(PERIOD),
        normalize_action(F.col(ACTION)).alias(ACTION),
    )


def kind_of(feed: DataFrame) -> Column:
    return action_kind(F.col(ACTION))


def valid_changes(feed: DataFrame) -> DataFrame:
    """Rows whose action is an upsert or a delete, with their ``kind``."""
    return feed.withColumn("kind", kind_of(feed)).where(F.col("kind") != IGNORED)


def select_periods(feed: DataFrame, periods: Iterable[str] | None = None,
                   up_to: str | None = None, after: str | None = None) -> DataFrame:
    """Restrict a feed to listed periods, to periods ``<= up_to`` or ``> after``.

    Six-digit periods order as text the way they order in time.
    """
    if periods is not None:
        feed = feed.where(F.col(PERIOD).isin(*list(periods)))
    if up_to is not None:
        feed = feed.where(F.col(PERIOD) <= F.lit(up_to))
    if after is not None:
        feed = feed.where(F.col(PERIOD) > F.lit(after))
    return feed


def _data_columns(base: DataFrame, feed: DataFrame) -> list[str]:
    extra = [c for c in feed.columns if c not in base.columns and c not in FEED_COLUMNS and c != "kind"]
    return list(base.columns) + extra


def _null_safe(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> Column:
    return left[left_key].eqNullSafe(right[right_key])


def _untouched(base: DataFrame, last: DataFrame, key: str, on: Column) -> DataFrame:
    """The base rows whose key has no valid change; ``on`` matches non-null keys."""
    kept = base.join(last.where(F.col(_KEY).isNotNull()), on, "left_anti")
    # The null key is one group of the aggregate, so this side has at most one row.
    # The flag is computed from the key (not a literal) so the join stays an equi-join.
    null_touched = F.broadcast(last.where(F.col(_KEY).isNull()).select(F.isnull(_KEY).alias(_NULL_TOUCHED)))
    return kept.join(null_touched, F.isnull(kept[key]) == null_touched[_NULL_TOUCHED], "left_anti")


def replay(base: DataFrame, feed: DataFrame, key: str, co_partitioned: bool = False) -> DataFrame:
    """Apply every period of ``feed`` to ``base`` by the replay rule, in one pass.

    Output columns: the base's, then columns only the change files carry
    (null for base rows).

    By default both sides of the base join are shuffled, so adaptive
    execution can split a base partition holding a hot key.  With
    ``co_partitioned`` the join uses the key alone, so a base already
    partitioned or bucketed by the key is joined where it lies.
    """
    columns = _data_columns(base, feed)
    valid = valid_changes(feed)
    # Six-digit periods compare as integers the way they compare as text; an
    # integer maximum runs as a hash aggregation.
    period = F.col(PERIOD).cast("int")
    last = valid.groupBy(F.col(key).alias(_KEY)).agg(F.min(period).alias(_FIRST), F.max(period).alias(_LAST))
    if co_partitioned:
        kept = _untouched(base, last, key, base[key] == last[_KEY])
    else:
        named = KeyFilter(last, _KEY, feed)
        near = named.candidates(base, key)
        # A second join key (a hash of the key, computed on both sides) keeps the
        # join from reusing the aggregate's partitioning, so both sides reach the
        # join through a shuffle stage: adaptive execution needs that before it
        # can split a base partition holding a hot key.
        on = (near[key] == last[_KEY]) & (F.xxhash64(near[key]) == F.xxhash64(last[_KEY]))
        kept = named.others(base, key).unionByName(_untouched(near, last, key, on))
    upserts = valid.where(F.col("kind") == UPSERT).withColumn(_ROW_PERIOD, period)
    # Few keys are touched in several periods; only their rows can be outdated.
    again = last.where(F.col(_FIRST) < F.col(_LAST))
    repeated = KeyFilter(again, _KEY, feed)
    near = repeated.candidates(upserts, key)
    outdated = near[key].eqNullSafe(again[_KEY]) & (near[_ROW_PERIOD] < again[_LAST])
    incoming = repeated.others(upserts, key).unionByName(near.join(again, outdated, "left_anti"))
    kept_rows = kept.select(
        *[F.col(c) if c in base.columns else F.lit(None).cast(feed.schema[c].dataType).alias(c) for c in columns]
    )
    incoming_rows = incoming.select(
        *[F.col(c) if c in feed.columns else F.lit(None).cast(base.schema[c].dataType).alias(c) for c in columns]
    )
    return kept_rows.unionByName(incoming_rows)


def apply_deletes(base: DataFrame, feed: DataFrame, key: str, period: str) -> DataFrame:
    """Remove every base row whose key has a delete in ``period``; upserts are not applied."""
    deletes = (
        valid_changes(select_periods(feed, [period]))
        .where(F.col("kind") == DELETE)
        .select(F.col(key).alias(_KEY))
        .distinct()
    )
    return base.join(deletes, _null_safe(base, key, deletes, _KEY), "left_anti")


def apply_upserts(base: DataFrame, feed: DataFrame, key: str, period: str) -> DataFrame:
    """Replace or insert whole rows from the upserts of ``period``; deletes are ignored."""
    upserts = select_periods(feed, [period]).where(kind_of(feed) == UPSERT)
    return replay(base, upserts, key)


def apply_period(base: DataFrame, feed: DataFrame, key: str, period: str) -> DataFrame:
    """Apply one period: its deletes, then its upserts (an upsert beats a delete)."""
    return replay(base, select_periods(feed, [period]), key)


def parse_period_list(text: str | Iterable[str]) -> list[str]:
    """A comma-separated period list, trimmed and de-duplicated, in ascending order."""
    items = text.split(",") if isinstance(text, str) else list(text)
    return sorted({p.strip() for p in items if p and p.strip()})
