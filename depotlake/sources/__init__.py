"""Data sources and sinks: input tables, CSV files, Parquet tables and the SQL catalog."""
