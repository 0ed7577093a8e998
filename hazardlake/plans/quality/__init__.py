"""Lakehouse monitoring: ingestion runs, loads, API requests, data-quality tests and freshness."""
