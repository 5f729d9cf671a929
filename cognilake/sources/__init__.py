"""Readers and writers for the assessment tables (Parquet, CSV rule files, JDBC) and staged results."""
