"""Data sources and sinks: Parquet directories, SQL insert scripts and published databases."""
