"""I/O for input tables, the raw object store and the lakehouse's Parquet tables."""
