"""Rolling statistics over the trailing time window before each row.

Spark recomputes a sliding range frame for every row and needs the key's whole history in one task.
Here the window length is a whole number of time slices, so it splits into three parts: the tail of the
oldest slice, some full slices, and the head of the current slice. Tails and heads are running
aggregates, and each full slice is aggregated once. The cost is linear and no task holds more than two
slices of a key.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.columns import with_columns_evaluated_once
from hazardlake.functions.times import (
    floor_divide,
    hours_between,
    to_micros,
    time_bucket,
)

# Builds a summary from aggregates of a value, wrapping each in the given function (e.g. to apply a window).
Aggregator = Callable[[Column, Callable[[Column], Column]], Column]

# More slices spread a hot key over more tasks, at the cost of more partial aggregates to merge.
BASELINE_SLICES = 14

# A z-score smaller than this is floating-point noise around zero.
_Z_EPSILON = 1e-6


def with_baseline(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    lookback: timedelta,
    min_points: int = 5,
    slices: int = BASELINE_SLICES,
) -> DataFrame:
    """Compare each value at time t with a rolling baseline over [t - `lookback`, t).

    Adds `baseline_count`, `baseline_mean` and `z_score`. The score is null when the baseline has
    fewer than `min_points` values or zero variance.
    """
    trailing = _with_trailing(
        df, keys, time_col, F.col(value), lookback, slices, _moments, _merge_moments
    )
    baseline = F.col("_trailing")
    count, mean = baseline["count"], baseline["mean"]
    score = F.try_divide(
        F.col(value) - mean, F.sqrt(F.try_divide(baseline["squares"], count - 1))
    )
    has_valid_baseline = (count >= min_points) & (
        baseline["least"] < baseline["greatest"]
    )
    # Otherwise a filter on the score would push the merge expressions into the join, in a method too large for the JIT.
    return with_columns_evaluated_once(
        trailing.select(*df.columns, baseline),
        baseline_count=count,
        baseline_mean=F.when(count > 0, mean),
        z_score=F.when(
            has_valid_baseline, F.when(F.abs(score) < _Z_EPSILON, 0.0).otherwise(score)
        ),
    ).drop("_trailing")


def with_rate_of_change(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    lookback: timedelta,
    slices: int = 1,
) -> DataFrame:
    """Add `reference_at` and `change_per_hour`, measured from the earliest value within `lookback`."""

    def earliest_reading(reading: Column, over: Callable[[Column], Column]) -> Column:
        return over(F.min(reading))

    trailing = _with_trailing(
        df,
        keys,
        time_col,
        F.struct(time_col, value),
        lookback,
        slices,
        earliest_reading,
        F.least,
    )
    reference = F.col("_trailing")
    rate = (F.col(value) - reference[value]) / hours_between(
        reference[time_col], time_col
    )
    return trailing.select(
        *df.columns,
        reference[time_col].alias("reference_at"),
        rate.alias("change_per_hour"),
    )


def filter_latest_window(
    df: DataFrame, keys: Sequence[str], time_col: str, lookback: timedelta
) -> DataFrame:
    """Keep each key's latest row and all rows within `lookback` before it; some older rows may remain.

    Spark drops older history on the map side, before the shuffle.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        time_bucket(time_col, lookback).desc()
    )
    return (
        df.withColumn("_age", F.dense_rank().over(recency_window))
        .filter(F.col("_age") <= 2)
        .drop("_age")
    )


def _with_trailing(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    lookback: timedelta,
    slices: int,
    aggregator: Aggregator,
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `_trailing`, the aggregate over each row's trailing window. `merge` combines two partial aggregates."""
    slice_micros, remainder = divmod(to_micros(lookback), slices)
    if slice_micros <= 0 or remainder:
        raise ValueError(
            f"A lookback of {lookback} does not divide into {slices} slices"
        )

    # Add a copy of each row (`_is_echo`) shifted by `lookback`, to the last instant it is in a later row's window.
    rows = df.withColumn("_is_echo", F.explode(F.array(F.lit(False), F.lit(True))))
    is_shifted = F.col("_is_echo")
    rows = rows.withColumn(
        "_clock",
        F.unix_micros(time_col) + F.when(is_shifted, to_micros(lookback)).otherwise(0),
    )
    rows = rows.withColumn("_slice", floor_divide(F.col("_clock"), slice_micros))

    slice_window = Window.partitionBy(*keys, "_slice")
    head_window = slice_window.orderBy("_clock").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = slice_window.orderBy(F.desc("_clock")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    partial_aggs = {
        "_tail": aggregator(
            F.when(is_shifted, value), lambda aggregate: aggregate.over(tail_window)
        ),
        "_head": aggregator(
            F.when(~is_shifted, value), lambda aggregate: aggregate.over(head_window)
        ),
    }
    rows = (
        rows.withColumns(partial_aggs)
        .filter(~is_shifted)
        .withColumn("_trailing", merge(*map(F.col, partial_aggs)))
    )
    if slices == 1:
        return rows

    full_slices_window = (
        Window.partitionBy(*keys).orderBy("_slice").rangeBetween(1 - slices, -1)
    )
    merged = F.aggregate(
        F.slice("_wholes", 2, slices),
        F.get("_wholes", 0),
        lambda left, right: merge(left, right),
    )
    full_slice_aggs = (
        df.groupBy(
            *keys, floor_divide(F.unix_micros(time_col), slice_micros).alias("_slice")
        )
        .agg(aggregator(value, lambda aggregate: aggregate).alias("_whole"))
        .withColumn("_wholes", F.collect_list("_whole").over(full_slices_window))
        .select(*keys, "_slice", merged.alias("_middle"))
    )
    head_and_tail = F.col("_trailing")
    middle = F.col("_middle")
    rows = rows.join(full_slice_aggs.hint("merge"), [*keys, "_slice"])
    return rows.withColumn(
        "_trailing",
        F.when(middle.isNull(), head_and_tail).otherwise(merge(head_and_tail, middle)),
    )


def _moment_struct(
    count: Column, mean: Column, m2: Column, min_value: Column, max_value: Column
) -> Column:
    """Build a moments struct. `m2` sums squared deviations from the mean to avoid catastrophic cancellation."""
    return F.struct(
        count.alias("count"),
        mean.alias("mean"),
        m2.alias("squares"),
        min_value.alias("least"),
        max_value.alias("greatest"),
    )


def _moments(value: Column, over: Callable[[Column], Column]) -> Column:
    count = over(F.count(value))
    mean = F.coalesce(over(F.avg(value)), F.lit(0.0))
    m2 = F.coalesce(over(F.var_pop(value)) * count, F.lit(0.0))
    return _moment_struct(count, mean, m2, over(F.min(value)), over(F.max(value)))


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge two moments structs using the pairwise variance update of Chan, Golub and LeVeque."""
    count = left["count"] + right["count"]
    right_weight = right["count"] / F.greatest(count, F.lit(1))
    delta = right["mean"] - left["mean"]
    return _moment_struct(
        count,
        left["mean"] + right_weight * delta,
        left["squares"]
        + right["squares"]
        + left["count"] * right_weight * delta * delta,
        F.least(left["least"], right["least"]),
        F.greatest(left["greatest"], right["greatest"]),
    )
