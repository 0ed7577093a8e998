"""SCD Type 2 history: one row per period in which an entity's tracked attributes are unchanged."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column
from hazardlake.operators.timelines import DEFAULT_SPAN, find_runs


def build_scd2_history(
    states: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tracked_cols: Sequence[str],
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Collapse observed states into versions with `valid_from`, `valid_to` and `is_current`.

    Comparison is null-safe, and reverting to earlier values creates a new version. An entity's versions
    have no overlaps or gaps.
    """
    return find_runs(
        states, keys, timestamp_col, F.array(F.struct(*tracked_cols)), span=span
    ).select(
        *keys,
        "label.*",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"),
    )


def is_valid_at(
    as_of: ColumnLike,
    valid_from: ColumnLike = "valid_from",
    valid_to: ColumnLike = "valid_to",
) -> Column:
    """Return whether a version is valid at `as_of`. Combine with key equality for an as-of join."""
    as_of = as_column(as_of)
    valid_to = as_column(valid_to)
    return (as_column(valid_from) <= as_of) & (valid_to.isNull() | (as_of < valid_to))
