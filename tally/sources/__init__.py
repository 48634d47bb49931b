"""Readers and writers: parquet tables, text folders, JSON lines, JDBC, catalog and broker topics."""
