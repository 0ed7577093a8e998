"""Ingest logged HTTP responses into the raw store and Bronze, with structural validation only."""
