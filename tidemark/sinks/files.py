"""File sinks that read back to the same rows.

* CSV: a header row; text keeps surrounding spaces, quotes, commas and line
  breaks (quoted fields); null is an empty field; times are
  ``YYYY-MM-DD HH:MM:SS`` without zone.
* JSON: one object per row (JSON Lines), every column present, null as JSON
  null, times as readable text.  Every object repeats the column names, so the
  part files are compressed with gzip (``.json.gz``).
* Parquet: names, order and types as they are.

Each table is a folder of part files written by the executors in parallel;
``overwrite`` replaces an earlier output completely, so a rerun after a
stopped attempt leaves nothing of that attempt behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("csv", "json", "parquet")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "encoding": "UTF-8",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "encoding": "UTF-8",
}


def check_format(fmt: str) -> str:
    """Reject an unknown output format before any work is done."""
    if fmt not in FORMATS:
        raise ValueError(f"Unsupported format: {fmt!r}; use one of {', '.join(FORMATS)}")
    return fmt


def table_path(out_dir: str, table: str, fmt: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}.{fmt}"


def write_table(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    check_format(fmt)
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**_JSON_OPTIONS).json(path, compression="gzip")
    else:
        writer.parquet(path)


def read_table(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`; pass the schema to get the original types."""
    check_format(fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # A quoted empty field is an empty text, an unquoted one is missing: no text equals the reader's null marker.
        return reader.options(**_CSV_OPTIONS, multiLine="true", nullValue="\x00missing\x00", emptyValue="").csv(path)
    return reader.options(**_JSON_OPTIONS).json(path)
