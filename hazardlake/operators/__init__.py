"""Reusable, skew-safe DataFrame operations. None requires all rows for a key in a single task."""
