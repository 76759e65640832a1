"""Writers: CSV, JSON and Parquet folders, catalog tables and the report view."""
