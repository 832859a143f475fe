"""Data I/O: schema definitions, Parquet tables, CSV files and tables that support upserts."""
