"""Deduplication by key and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column


def top_n_per_key(
    frame: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies the limit on the map side, so a hot key shuffles at most `limit` rows
    per task.
    """
    ranked = frame.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def least_per_key(
    frame: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key when sorted by `order`."""
    return top_n_per_key(frame, keys, order, 1, "_rank").drop("_rank")


def greatest_per_key(
    frame: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key when sorted by `order` descending, with nulls last."""
    return least_per_key(
        frame, keys, [as_column(column).desc_nulls_last() for column in order]
    )


def find_duplicate_keys(
    frame: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return keys that occur more than once, with their `row_count` and any additional aggregates."""
    return (
        frame.groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .filter(F.col("row_count") > 1)
    )
