"""Readers and writers: declared-schema Parquet tables and CSV directories."""

from refaudit.sources.tables import ingest_report, read_table, read_tables, table_path

__all__ = ["ingest_report", "read_table", "read_tables", "table_path"]
