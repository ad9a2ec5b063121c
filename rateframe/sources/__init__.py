"""Reading and writing release tables: declared schemas, Parquet, headered text, shared folders."""
