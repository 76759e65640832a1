"""Text expressions: change-file actions and file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actions a change file may carry after normalising, and what each one does.
UPSERT_ACTIONS = ("add", "update")
DELETE_ACTIONS = ("delete",)

UPSERT = "upsert"
DELETE = "delete"
IGNORED = "ignored"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and line breaks included.

    ``F.trim`` only removes spaces, so a regular expression does the work.
    """
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_action(c: Column | str) -> Column:
    """Strip and lower-case a free-text action; null stays null."""
    return F.lower(strip_whitespace(c))


def action_kind(normalized: Column | str) -> Column:
    """Classify a normalised action as 'upsert', 'delete' or 'ignored'.

    ``add`` and ``update`` mean the same thing; anything else, including an
    empty or missing action, is ignored by the replay.
    """
    a = _col(normalized)
    return (
        F.when(a.isin(*UPSERT_ACTIONS), F.lit(UPSERT))
        .when(a.isin(*DELETE_ACTIONS), F.lit(DELETE))
        .otherwise(F.lit(IGNORED))
    )


def file_name(path: Column | str) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_stem(path: Column | str, suffix: str = ".csv") -> Column:
    """File name without ``suffix`` (exact, case-sensitive); null for other files."""
    pattern = r"^(.*)" + re.escape(suffix) + "$"
    name = file_name(path)
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))
