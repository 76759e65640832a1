"""tidemark: keep contact-centre tables current from periodic change files, on Spark.

The library loads table snapshots, replays monthly add / update / delete change
files on top of them in one distributed pass, checks keys, converts UTC times to
US Eastern wall-clock time, writes the cleaned tables to files or a catalog and
reports on them.  Every step is an ordinary DataFrame plan, so Catalyst prunes
columns, pushes filters into the scans and picks join strategies.

Layout:
  functions/  column expressions (action text, periods, time parsing, numbers)
  sources/    readers: landed tables, folder listings, CSV folders
  operators/  DataFrame -> DataFrame building blocks (replay, checks, reports)
  plans/      runnable jobs over a folder of landed tables: (spark, path) -> DataFrame
  sinks/      writers: CSV, JSON, Parquet, catalog tables and views
  streaming/  Structured Streaming variants of the replay and its audits
"""

__version__ = "0.1.0"
