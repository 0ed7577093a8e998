"""Splitting a backlog into batches that can be committed separately."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUANTILE_ACCURACY = 100


def split_by_range(
    df: DataFrame, range_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split all rows into at most `num_batches` contiguous ranges with similar row counts.

    `range_col` must be a non-null number or timestamp. Rows with equal values stay in the same batch.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one portion")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        df.agg(
            F.percentile_approx(
                range_col, probabilities, _QUANTILE_ACCURACY * num_batches
            )
        )
        if probabilities
        else None
    )
    boundaries = sorted(set(quantiles.first()[0] or [])) if quantiles else []
    batches = []
    for lower, upper in pairwise([None, *boundaries, None]):
        batch = df if lower is None else df.filter(range_col > lower)
        batches.append(batch if upper is None else batch.filter(range_col <= upper))
    return batches
