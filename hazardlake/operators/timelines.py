"""Skew-resistant window operations over each key's time series.

A window partitioned by key alone would put the whole history of a hot key, such as a busy ferry, in
one task. These operators split each series into time slices of length `span`, process the slices
independently, and then stitch them together using a few rows per slice. Results do not depend on
`span`; reduce it if a single slice of one key is too large for a task.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, is_true
from hazardlake.functions.times import to_micros, micros_between, time_bucket

DEFAULT_SPAN = timedelta(minutes=10)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_cols: Sequence[str] = ("previous",),
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Add lagged `columns` per key as structs; the nth entry of `output_cols` holds the row at lag n.

    `order` must start with a timestamp column and be unique within a key.
    """
    row = F.struct(*columns)
    max_lag = len(output_cols)
    slice_window = Window.partitionBy(*keys, time_bucket(order[0], span)).orderBy(
        *order
    )
    is_boundary = (
        F.lag(F.lit(1), max_lag).over(slice_window).isNull()
        | F.lead(F.lit(1), max_lag).over(slice_window).isNull()
    )
    lag_cols = {
        name: F.lag(row, offset).over(slice_window)
        for offset, name in enumerate(output_cols, start=1)
    }
    lagged = df.withColumns({**lag_cols, "_at_edge": is_boundary})

    stitch_window = Window.partitionBy(
        *keys, _stitch_partition(F.col("_at_edge"), time_bucket(order[0], span))
    ).orderBy(*order)
    stitched_cols = {
        name: F.coalesce(name, F.lag(row, offset).over(stitch_window))
        for offset, name in enumerate(output_cols, start=1)
    }
    return lagged.withColumns(stitched_cols).drop("_at_edge")


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: ColumnLike,
    output_col: str,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Add the running maximum of `value` per key, including the current row."""
    return _with_running_aggregate(
        df, keys, order, value, output_col, span, F.max, F.greatest
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Add a row number per key, starting at 1."""

    def add_offset(slice_row_number: Column, offset: Column) -> Column:
        return slice_row_number + F.coalesce(offset, F.lit(0))

    return _with_running_aggregate(
        df, keys, order, F.lit(1), output_col, span, F.sum, add_offset
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: ColumnLike,
    output_col: str,
    span: timedelta,
    aggregate: Callable[[ColumnLike], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = df.withColumn("_slice", time_bucket(order[0], span))
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        sliced.groupBy(*keys, "_slice")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_slice",
            aggregate("_total").over(prior_slices_window).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_value = combine(aggregate(value).over(running_window), F.col("_carried"))
    return sliced.join(prior_totals.hint("merge"), [*keys, "_slice"]).select(
        *df.columns, running_value.alias(output_col)
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    labels: Column,
    max_gap: timedelta | None = None,
    maxima: Mapping[str, Column] | None = None,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows that share a label (gaps and islands).

    `labels` is an array, so a row may be in several runs or in none; `time_col` must be unique within a key.
    A gap longer than `max_gap` ends a run. Each run has the keys, `label`, `first_at`, `last_at`,
    `next_at` (the timestamp of the key's next row), `row_count` and the maximum of each expression in `maxima`.
    """
    maxima = maxima or {}
    sliced = df.select(
        *keys,
        time_bucket(time_col, span).alias("_slice"),
        F.col(time_col).alias("_at"),
        labels.alias("_labels"),
        *(value.alias(name) for name, value in maxima.items()),
    )
    segments = _find_runs_per_slice(sliced, keys, max_gap, list(maxima))
    is_boundary = F.col("_opens_slice") | F.col("next_at").isNull()
    segments = segments.withColumn(
        "_lane", _stitch_partition(is_boundary, F.col("_slice"))
    )
    return _stitch_runs(segments, [*keys, "_lane"], max_gap, list(maxima)).drop("_lane")


def _stitch_partition(is_boundary: Column, slice_id: Column) -> Column:
    """Return a partition key that groups the few slice-boundary rows together and keeps other rows in their slice."""
    return F.when(~is_boundary, slice_id)


def _is_within_gap(earlier: Column, later: Column, max_gap: timedelta | None) -> Column:
    return (
        F.lit(True)
        if max_gap is None
        else micros_between(earlier, later) <= to_micros(max_gap)
    )


def _find_runs_per_slice(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta | None, maxima: Sequence[str]
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    neighbour_cols = {
        "next_at": F.lead("_at").over(slice_window),
        "_opens_slice": F.lag("_at").over(slice_window).isNull(),
    }
    initial_run_cols = {
        "first_at": F.col("_at"),
        "last_at": F.col("_at"),
        "row_count": F.lit(1),
    }
    # Keep unlabelled rows until stitching, because they separate runs in adjacent slices.
    segments = df.withColumns(neighbour_cols | initial_run_cols).withColumn(
        "label", F.explode_outer("_labels")
    )
    return _merge_adjacent_runs(
        segments, [*keys, "_slice"], max_gap, ["_opens_slice", *maxima]
    )


def _stitch_runs(
    segments: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta | None,
    maxima: Sequence[str],
) -> DataFrame:
    later_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_slice"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    linked = segments.withColumn(
        "next_at", F.coalesce("next_at", F.min("first_at").over(later_slices_window))
    )
    return _merge_adjacent_runs(
        linked.filter(F.isnotnull("label")), keys, max_gap, maxima
    )


def _merge_adjacent_runs(
    segments: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta | None,
    maxima: Sequence[str],
) -> DataFrame:
    """Merge consecutive segments with the same label into a single run.

    There may be nearly as many runs as rows, too many to group in memory. Instead, each run's statistics come from
    running aggregates at its last segment, all of which share one sort order.
    """
    label_window = Window.partitionBy(*keys, "label").orderBy("first_at")
    running_window = label_window.rowsBetween(Window.unboundedPreceding, 0)
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    next_at = F.col("next_at")

    def is_run_boundary(
        left_last_at: Column, left_next_at: Column, right_first_at: Column
    ) -> Column:
        return ~is_true(
            (left_next_at == right_first_at)
            & _is_within_gap(left_last_at, right_first_at, max_gap)
        )

    def value_at_run_start(increasing_value: Column) -> Column:
        return F.max(F.when(F.col("_starts"), increasing_value)).over(running_window)

    boundary_cols = {
        "_starts": is_run_boundary(
            F.lag(last_at).over(label_window),
            F.lag(next_at).over(label_window),
            first_at,
        ),
        "_ends": is_run_boundary(last_at, next_at, F.lead(first_at).over(label_window)),
        "_rows": F.sum("row_count").over(running_window),
    }
    start_cols = {
        "_since": value_at_run_start(first_at),
        "_rows_before": value_at_run_start(F.col("_rows") - F.col("row_count")),
    }
    max_cols = {
        name: F.max(F.struct("_since", name)).over(running_window)[name]
        for name in maxima
    }
    run_ends = (
        segments.withColumns(boundary_cols)
        .withColumns(start_cols)
        .withColumns(max_cols)
        .filter("_ends")
    )
    row_count = (F.col("_rows") - F.col("_rows_before")).alias("row_count")
    return run_ends.select(
        *keys,
        "label",
        F.col("_since").alias("first_at"),
        last_at,
        next_at,
        row_count,
        *maxima,
    )
