"""Declared column types for CSV landings.

A declaration names the type of every column that is not plain text.  Files are
bound to it by column name, so what a table's columns hold never depends on the
values that one file happens to have: notes that all look like ``007`` stay text
and a column without any value keeps its type.

A cell that does not fit its column's type becomes null in the loaded table and
is set aside with its file, so it can be mended and landed again.  No row is
dropped for it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import coerce_number
from tidemark.functions.time import parse_instant

log = logging.getLogger("tidemark")

WHOLE, NUMBER, TIME = "whole number", "number", "time"  # every other column is text
Types = Mapping[str, Mapping[str, str]]

# The contact-centre tables.
SUPPORT_TYPES: Types = {
    "interactions": {
        "interaction_id": WHOLE, "category_id": WHOLE, "call_duration_minutes": WHOLE, "satisfaction_rating": NUMBER,
        "timestamp": TIME, "interaction_start": TIME, "agent_resolution_timestamp": TIME, "interaction_end": TIME,
    },
    "contact_centers": {"seats": WHOLE},
    "service_categories": {"category_id": WHOLE},
}

_WHOLE_TEXT = r"^[+-]?[0-9]+$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$"

SET_ASIDE = "source_file string, column_name string, row_key string, value string"


def _value(text: Column, kind: str | None) -> Column:
    """The cell's typed value, null if it does not fit."""
    if kind == WHOLE:
        return F.when(text.rlike(_WHOLE_TEXT), text.try_cast("bigint"))
    if kind == NUMBER:
        return coerce_number(text)
    if kind == TIME:
        # The date and the time must exist, and so must the offset.
        exists = text.rlike(_TIME_TEXT) & text.try_cast("timestamp").isNotNull()
        return parse_instant(F.when(exists, text))
    return text


def typed(texts: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Text columns under their declared types; cells that do not fit are null."""
    return texts.select(*[_value(F.col(c), types.get(c)).alias(c) for c in texts.columns])


def misfits(texts: DataFrame, types: Mapping[str, str], key: str, source_file: Column) -> DataFrame:
    """One row for each cell that does not fit its declared type, with the row's key as text."""
    declared = [c for c in texts.columns if c in types]
    if not declared:
        return texts.sparkSession.createDataFrame([], SET_ASIDE)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(_value(F.col(c), types[c]).isNull(), F.col(c)).alias("value")) for c in declared])
    row_key = (F.col(key) if key in texts.columns else F.lit(None)).cast("string")
    rows = texts.select(source_file.alias("source_file"), row_key.alias("row_key"), F.explode(cells).alias("cell"))
    return rows.where("cell.value is not null").select("source_file", "cell.column_name", "row_key", "cell.value")


def log_misfits(set_aside: DataFrame) -> None:
    """Warns of every file with cells set aside: one row for each file is counted."""
    for r in set_aside.groupBy("source_file").count().orderBy("source_file").collect():
        log.warning("%s: %d cells do not fit their column's type and were set aside", r["source_file"], r["count"])
