"""Declared table schemas, Parquet and JDBC sources, and sinks."""
