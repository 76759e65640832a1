"""CSV landing folders: snapshots in one folder, change files in another.

* A folder's tables are the entries directly inside it whose name ends in
  exactly ``.csv`` (a file, or a folder of part files as Spark writes it);
  other names and deeper entries are ignored.  Listing uses the Hadoop file
  system of the path, so it works on any storage the cluster can read.
* Every file is read by its own header: all columns as text first, so a
  multi-file read never binds columns by position.
* Missing-value tokens become null.  Columns then take their declared types
  (:mod:`tidemark.sources.declared`).  Without a declaration, one aggregate pass
  per file tells which columns are integers, decimals or booleans; a column gets
  one type across all files of a table (the widest that fits every file), so the
  snapshot and its change files can be united by name.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.declared import SET_ASIDE, Types, log_misfits, misfits, typed
from tidemark.sources.listing import CHANGE_FOLDER, SNAPSHOT_FOLDER

log = logging.getLogger("tidemark")

# Text the pandas CSV reader takes as missing by default; cells holding exactly
# one of these become null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BOOLEAN = r"^(?i)(true|false)$"

# Narrowest first: a column takes the first type every file allows.
_TYPE_ORDER = ("bigint", "double", "boolean", "string")
# Types that can hold every value of a column of the given kind.
_FITS = {
    "bigint": {"bigint", "double", "string"},
    "double": {"double", "string"},
    "boolean": {"boolean", "string"},
    "string": {"string"},
    "empty": set(_TYPE_ORDER),
}


@dataclass
class FolderEntry:
    name: str
    path: str
    is_dir: bool
    size_bytes: int
    modified_ms: int


def list_folder(spark: SparkSession, folder: str) -> list[FolderEntry]:
    """Entries directly in ``folder`` (not recursive), via the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [
        FolderEntry(s.getPath().getName(), s.getPath().toString(), s.isDirectory(), s.getLen(), s.getModificationTime())
        for s in fs.listStatus(path)
    ]


def csv_entries(spark: SparkSession, folder: str) -> dict[str, str]:
    """Table stem -> path for entries ending in exactly ``.csv`` (case-sensitive)."""
    out = {}
    for e in sorted(list_folder(spark, folder), key=lambda e: e.name):
        if not e.name.endswith(".csv"):
            continue
        if e.name.startswith((".", "_")):
            log.warning("Ignoring %s: Spark takes files with such names for hidden ones", e.path)
            continue
        out[e.name[: -len(".csv")]] = e.path
    return out


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """All columns as text, by the file's own header, padding and quotes kept.

    Several tasks share a large file.  A record that goes on after a line break
    inside quotes then raises; with ``multiline`` it is read, by one task a file.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "PERMISSIVE" if multiline else "FAILFAST")
        .option("columnPruning", "true" if multiline else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def null_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn cells holding exactly a missing-value token into null."""
    return df.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in df.columns])


def _kind_aggregates(columns: list[str]) -> list:
    aggs = []
    for c in columns:
        v = F.col(c)
        # Whole numbers beyond 64 bits stay text, or their last digits would be lost.
        fits = ~v.rlike(_INTEGER) | v.try_cast("bigint").isNotNull()
        aggs += [
            F.coalesce(F.bool_and(v.rlike(_INTEGER) & fits), F.lit(True)).alias(f"{c}\x00bigint"),
            F.coalesce(F.bool_and(v.rlike(_DECIMAL) & fits), F.lit(True)).alias(f"{c}\x00double"),
            F.coalesce(F.bool_and(v.rlike(_BOOLEAN)), F.lit(True)).alias(f"{c}\x00boolean"),
            F.count(v).alias(f"{c}\x00values"),
        ]
    return aggs


def _kinds_of_row(row: dict, columns: list[str]) -> dict[str, str]:
    kinds = {}
    for c in columns:
        if not row[f"{c}\x00values"]:
            kinds[c] = "empty"
        else:
            kinds[c] = next(t for t in _TYPE_ORDER if t == "string" or row[f"{c}\x00{t}"])
    return kinds


def column_kinds(df: DataFrame) -> dict[str, str]:
    """The narrowest type each text column's non-null values fit, in one aggregate pass."""
    return _kinds_of_row(df.agg(*_kind_aggregates(df.columns)).collect()[0].asDict(), df.columns)


def column_kinds_by_file(df: DataFrame, file_column: str = "source_file") -> list[dict[str, str]]:
    """Per file (one row per file), the narrowest type of each column: one aggregation for all files.

    A column a file lacks counts as empty for that file.
    """
    columns = [c for c in df.columns if c != file_column]
    rows = df.groupBy(file_column).agg(*_kind_aggregates(columns)).collect()
    return [_kinds_of_row(r.asDict(), columns) for r in rows]


def settle_types(kinds: list[dict[str, str]]) -> dict[str, str]:
    """One type per column over several files: the first type every file allows."""
    allowed: dict[str, set[str]] = {}
    for per_file in kinds:
        for c, k in per_file.items():
            allowed[c] = allowed.get(c, set(_TYPE_ORDER)) & _FITS[k]
    return {c: next(t for t in _TYPE_ORDER if t in a) for c, a in allowed.items()}


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    def cast(c: str):
        t = types.get(c, "string")
        if t == "boolean":
            return F.lower(F.col(c)).cast("boolean").alias(c)
        return F.col(c).cast(t).alias(c)

    return df.select(*[cast(c) for c in df.columns])


def scan_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """One CSV with its header, null tokens as null and inferred column types."""
    text = null_tokens(read_csv_text(spark, path, multiline))
    return cast_columns(text, column_kinds(text))


@dataclass
class CsvLanding:
    """Snapshots and change files of a CSV landing, typed consistently per table.

    ``set_aside`` holds the cells that do not fit declared types.
    """

    snapshots: dict[str, DataFrame]
    change_rows: dict[str, DataFrame]
    change_files: dict[str, list[tuple[str, str]]]
    set_aside: DataFrame | None = None


def _inferred(snapshot: DataFrame, changes: DataFrame | None) -> dict[str, str]:
    """One type per column for a table's snapshot and change files."""
    types = settle_types([column_kinds(snapshot)] + (column_kinds_by_file(changes) if changes is not None else []))
    return types | {"action": "string", "source_file": "string"}


def scan_landing_folders(spark: SparkSession, root: str, snapshot_folder: str = SNAPSHOT_FOLDER,
                         change_folder: str = CHANGE_FOLDER, multiline: bool = False, types: Types | None = None) -> CsvLanding:
    """Read a landing root's snapshot and change CSVs with one type per column and table.

    ``types`` declares the types of each table's columns; every other column is
    text then.  Without it, types are inferred from all files of a table.

    Change files are routed by name (``<table>_delta_<YYYYMM>.csv``) to the
    snapshot tables; files of tables without a snapshot are ignored.  Each
    change file's rows carry ``source_file``, its path relative to the root.
    """
    root = root.rstrip("/")
    snap_paths = csv_entries(spark, f"{root}/{snapshot_folder}")
    texts = {t: null_tokens(read_csv_text(spark, p, multiline)) for t, p in snap_paths.items()}
    files: dict[str, list[tuple[str, str]]] = {}
    for stem, path in csv_entries(spark, f"{root}/{change_folder}").items():
        table, sep, period = stem.rpartition("_delta_")
        if not sep or len(period) != 6 or not period.isdigit():
            continue
        if table not in snap_paths:
            log.info("Ignoring change file %s: no snapshot named %s", stem, table)
            continue
        files.setdefault(table, []).append((f"{change_folder}/{stem}.csv", path))
    snapshots, changes, set_aside = {}, {}, None if types is None else spark.createDataFrame([], SET_ASIDE)
    for table, text in texts.items():
        united = None
        for rel, path in files.get(table, []):
            rows = null_tokens(read_csv_text(spark, path, multiline)).withColumn("source_file", F.lit(rel))
            if "action" not in rows.columns:
                raise ValueError(f"change file {rel} has no 'action' column")
            united = rows if united is None else united.unionByName(rows, allowMissingColumns=True)
        if types is None:
            kinds, cast = _inferred(text, united), cast_columns
        else:
            kinds, cast = types.get(table, {}), typed
            set_aside = set_aside.unionByName(misfits(text, kinds, text.columns[0], F.lit(f"{snapshot_folder}/{table}.csv")))
            if united is not None:
                set_aside = set_aside.unionByName(misfits(united, kinds, text.columns[0], F.col("source_file")))
        snapshots[table] = cast(text, kinds)
        if united is not None:
            changes[table] = cast(united, kinds)
        log.info("Loaded %s (%d change files)", table, len(files.get(table, [])))
    return CsvLanding(snapshots, changes, files, set_aside)


def load_declared(spark: SparkSession, root: str, types: Types, out_dir: str, multiline: bool = False) -> DataFrame:
    """Write a landing's typed tables to ``out_dir`` and return the cells set aside, which are written apart from them.

    ``<table>.parquet`` holds a snapshot and ``<table>_changes.parquet`` the rows of all its change files.
    """
    scanned = scan_landing_folders(spark, root, multiline=multiline, types=types)
    out_dir = out_dir.rstrip("/")
    for table, rows in scanned.snapshots.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{table}.parquet")
    for table, rows in scanned.change_rows.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{table}_changes.parquet")
    scanned.set_aside.write.mode("overwrite").parquet(f"{out_dir}/_set_aside.parquet")
    set_aside = spark.read.parquet(f"{out_dir}/_set_aside.parquet")
    log_misfits(set_aside)
    return set_aside


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def landing_from_csv(spark: SparkSession, root: str, snapshot_folder: str = SNAPSHOT_FOLDER,
                     change_folder: str = CHANGE_FOLDER, multiline: bool = False, types: Types | None = None,
                     store_dir: str | None = None):
    """A :class:`~tidemark.sources.landed.Landing` over CSV folders, ready for the replay jobs.

    ``types`` declares column types as in :func:`scan_landing_folders`; the number of
    cells that do not fit is logged for every file.  With ``store_dir``, a new folder,
    the typed tables are kept there as Parquet, so jobs that read them several times
    parse the CSV files only once.

    The listing (one row per entry of the two folders, with CSV headers) is
    built from the folder listing; it is metadata, one row per file.
    """
    from tidemark.sources.landed import Landing

    scanned = scan_landing_folders(spark, root, snapshot_folder, change_folder, multiline, types)
    if scanned.set_aside is not None:
        log_misfits(scanned.set_aside)
    snapshots, change_rows = scanned.snapshots, scanned.change_rows
    if store_dir is not None:
        snapshots = {t: _stored(df, f"{store_dir}/{t}.parquet") for t, df in snapshots.items()}
        change_rows = {t: _stored(df, f"{store_dir}/{t}_changes.parquet") for t, df in change_rows.items()}
    rows = []
    for folder in (snapshot_folder, change_folder):
        for e in list_folder(spark, f"{root.rstrip('/')}/{folder}"):
            header = read_csv_text(spark, e.path, multiline).columns if e.name.endswith(".csv") else None
            rows.append((f"{folder}/{e.name}", e.size_bytes, e.modified_ms, header))
    schema = "path string, size_bytes bigint, modified_ms bigint, header array<string>"
    listing = spark.createDataFrame(rows, schema).select(
        "path", "size_bytes", F.timestamp_millis("modified_ms").alias("modified_at"), "header"
    )
    return Landing(spark, listing, snapshots, change_rows, snapshot_folder, change_folder)
