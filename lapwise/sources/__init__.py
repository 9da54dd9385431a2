"""Data I/O: table schemas, Parquet, SQLite, CSV and the shared working directory."""
