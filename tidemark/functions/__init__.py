"""Column expressions shared by the operators; all are built-in Spark functions."""

from tidemark.functions.numbers import coerce_number
from tidemark.functions.text import (
    action_kind,
    file_name,
    file_stem,
    normalize_action,
    strip_whitespace,
)
from tidemark.functions.time import (
    local_wall_clock,
    minutes_between_instants,
    minutes_between_wall_clock,
    month_start,
    parse_instant,
    utc_wall_clock,
)

__all__ = [
    "action_kind",
    "coerce_number",
    "file_name",
    "file_stem",
    "local_wall_clock",
    "minutes_between_instants",
    "minutes_between_wall_clock",
    "month_start",
    "normalize_action",
    "parse_instant",
    "strip_whitespace",
    "utc_wall_clock",
]
