"""Readers and writers: typed Parquet tables, text lines, JDBC, document exports, snapshots."""

from tessera.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
