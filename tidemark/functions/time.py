"""Time expressions.

Interaction times arrive as text naming an instant: ``YYYY-MM-DD HH:MM:SS``
(read as UTC), optionally with a ``T`` separator and a ``Z`` or ``+hh:mm`` /
``-hh:mm`` offset.  Every function here gives the same answer whatever the
session time zone is:

* :func:`parse_instant` gives a ``timestamp`` (an instant) by making the
  offset explicit (``Z`` when absent) before Spark's own cast;
* :func:`local_wall_clock` shifts that instant by the zone's offset at that
  instant with ``from_utc_timestamp`` (daylight saving observed) and reads
  the result as ``timestamp_ntz`` by interval arithmetic from the epoch;
* :func:`utc_wall_clock` does the same without the shift.

All of it runs as built-in expressions inside whole-stage code generation;
the zone is resolved once per task, not per row.

Text that does not parse raises under ANSI mode (Spark's default), as a bad
time in the input should stop the job rather than turn into a null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone the reports use: US Eastern with daylight saving (not the fixed "EST").
EASTERN = "America/New_York"

_EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_zone(t: Column) -> Column:
    """Text ends in 'Z' or an offset such as '+02:00' / '-0500' (plain string tests, no regex)."""
    offset = F.substring(t, -6, 1).isin("+", "-") | F.substring(t, -5, 1).isin("+", "-")
    return t.endswith("Z") | offset & (F.length(t) > 10)


def parse_instant(text: Column | str) -> Column:
    """The instant (``timestamp``) a time text names; text without an offset is UTC.

    The offset is made explicit before Spark's own cast, so the session zone
    never applies; text that is not a date and time raises.
    """
    t = _col(text)
    # A date alone is its midnight.
    zone = F.when(F.length(t) == 10, F.lit(" 00:00:00Z")).otherwise(F.lit("Z"))
    return F.when(_has_zone(t), t).otherwise(F.concat(t, zone)).cast("timestamp")


def _wall_clock_of_micros(micros: Column) -> Column:
    """``timestamp_ntz`` whose wall-clock reading is the given microseconds after the epoch."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_wall_clock(text: Column | str) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) of a time text; null stays null."""
    return _wall_clock_of_micros(F.unix_micros(parse_instant(text)))


def local_wall_clock(text: Column | str, zone: str = EASTERN) -> Column:
    """Wall-clock time in ``zone`` (``timestamp_ntz``) at the instant a time text names.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (daylight saving observed) without reference to the session zone.
    """
    return wall_clock_at(parse_instant(text), zone)


def wall_clock_at(instant: Column | str, zone: str = EASTERN) -> Column:
    """Wall-clock time in ``zone`` (``timestamp_ntz``) at an instant (``timestamp``)."""
    return _wall_clock_of_micros(F.unix_micros(F.from_utc_timestamp(_col(instant), zone)))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a ``timestamp_ntz`` or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def minutes_between_wall_clock(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` wall-clock values, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def minutes_between_instants(start: Column | str, end: Column | str) -> Column:
    """Whole minutes between two instants, truncated toward zero (zone-free)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # A double quotient of whole microseconds is never within rounding distance
    # of the next integer, so the cast (which truncates toward zero) is exact.
    return (micros / F.lit(60_000_000.0)).cast("bigint")

