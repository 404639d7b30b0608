"""Data sources and sinks: Parquet tables, CSV folders, vendors, databases and SQL views."""
