"""Compare the time-sliced operators with pure Python references, using slices shorter and longer than the series."""

import statistics
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from hazardlake.operators.history import build_scd2_history
from hazardlake.operators.timelines import (
    find_runs,
    with_lag,
    with_row_number,
    with_running_max,
)
from hazardlake.operators.trailing import with_baseline, with_rate_of_change
from tests.support import assert_same_rows, at, create_df, collect_sorted_tuples

SPANS = [timedelta(minutes=1), timedelta(minutes=47), timedelta(days=400)]
SERIES_SCHEMA = "key string, at timestamp, value double"


@pytest.fixture(scope="module")
def timelines():
    rng = Random(2)

    def make_timeline(key, size):
        minutes = sorted(rng.sample(range(900), size))
        return [
            (key, at(minutes=minute), float(rng.randrange(4))) for minute in minutes
        ]

    return {
        key: make_timeline(key, size)
        for key, size in {"busy": 300, "quiet": 25, "pair": 2, "lone": 1}.items()
    }


@pytest.fixture(scope="module")
def series(spark, timelines):
    return create_df(
        spark,
        SERIES_SCHEMA,
        [row for rows in timelines.values() for row in reversed(rows)],
    ).repartition(3)


@pytest.mark.parametrize("span", SPANS)
def test_with_lag_returns_previous_rows(series, timelines, span):
    lagged_df = with_lag(series, ["key"], ["at"], ["at"], ("previous", "earlier"), span)
    expected = [
        (
            key,
            row[1],
            *(
                rows[index - offset][1] if index >= offset else None
                for offset in (1, 2)
            ),
        )
        for key, rows in timelines.items()
        for index, row in enumerate(rows)
    ]
    assert_same_rows(
        lagged_df.select("key", "at", "previous.at", "earlier.at").toDF(*"abcd"),
        expected,
    )


@pytest.mark.parametrize("span", SPANS)
def test_running_aggregates(series, timelines, span):
    numbered_df = with_row_number(series, ["key"], ["at"], "number", span)
    expected = [
        (*row, row_number, max(window_row[2] for window_row in rows[:row_number]))
        for rows in timelines.values()
        for row_number, row in enumerate(rows, start=1)
    ]
    assert_same_rows(
        with_running_max(numbered_df, ["key"], ["at"], "value", "highest", span),
        expected,
    )


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=4)])
@pytest.mark.parametrize("span", SPANS)
def test_find_runs_handles_overlapping_labels(series, timelines, span, max_gap):
    levels = F.filter(F.lit([1, 2]), lambda level: F.col("value") >= level)
    expected = []
    for key, rows in timelines.items():
        for level in (1, 2):
            run = []
            for row in [*rows, (key, None, 0)]:
                if run and (
                    row[2] < level or (max_gap and row[1] - run[-1][1] > max_gap)
                ):
                    expected.append(
                        (
                            key,
                            level,
                            run[0][1],
                            run[-1][1],
                            row[1],
                            len(run),
                            max(run_row[2] for run_row in run),
                        )
                    )
                    run = []
                run += [row] * (row[2] >= level)
    assert_same_rows(
        find_runs(
            series, ["key"], "at", levels, max_gap, {"peak": F.col("value")}, span
        ),
        expected,
    )


def test_scd2_history_creates_new_versions_for_null_and_reverted_values(spark):
    values = [1.0, 1.0, None, None, 1.0]
    states_df = create_df(
        spark,
        SERIES_SCHEMA,
        [("key", at(hours=hour), value) for hour, value in enumerate(values)],
    )
    expected = [
        ("key", 1.0, at(hours=0), at(hours=2), False),
        ("key", None, at(hours=2), at(hours=4), False),
        ("key", 1.0, at(hours=4), None, True),
    ]
    assert_same_rows(build_scd2_history(states_df, ["key"], "at", ["value"]), expected)


def test_scd2_history_has_no_overlaps_or_gaps(series, timelines):
    history = sorted(
        collect_sorted_tuples(build_scd2_history(series, ["key"], "at", ["value"])),
        key=lambda row: (row[0], row[2]),
    )
    for key, rows in groupby(history, key=lambda row: row[0]):
        starts, ends = zip(*(row[2:4] for row in rows), strict=True)
        assert (timelines[key][0][1], *ends) == (*starts, None)


@pytest.mark.parametrize("slices", [1, 2, 15])
def test_trailing_windows_include_start_and_exclude_end(series, timelines, slices):
    lookback = timedelta(minutes=30)
    expected_baselines, expected_rates = [], []
    for rows in timelines.values():
        for row in rows:
            window_rows = [
                candidate
                for candidate in rows
                if row[1] - lookback <= candidate[1] < row[1]
            ]
            values = [window_row[2] for window_row in window_rows]
            mean = statistics.mean(values) if values else None
            has_z_score = len(values) >= 5 and len(set(values)) > 1
            expected_baselines.append(
                (
                    *row,
                    len(values),
                    mean,
                    (row[2] - mean) / statistics.stdev(values) if has_z_score else None,
                )
            )
            first_ts = window_rows[0][1] if window_rows else None
            expected_rates.append(
                (
                    *row,
                    first_ts,
                    first_ts
                    and (row[2] - values[0])
                    / ((row[1] - first_ts) / timedelta(hours=1)),
                )
            )
    assert_same_rows(
        with_baseline(series, ["key"], "at", "value", lookback, slices=slices),
        expected_baselines,
    )
    assert_same_rows(
        with_rate_of_change(series, ["key"], "at", "value", lookback, slices),
        expected_rates,
    )


def test_baseline_is_numerically_stable_for_large_values_after_outlier(spark):
    values = [1e15, *(1e6 + 0.25 * (step % 3) for step in range(60))]
    df = create_df(
        spark,
        SERIES_SCHEMA,
        [("key", at(hours=hour), value) for hour, value in enumerate(values)],
    )
    last_row = (
        with_baseline(df, ["key"], "at", "value", timedelta(hours=28))
        .orderBy(F.desc("at"))
        .first()
    )
    window_values = values[-29:-1]
    expected_z_score = (values[-1] - statistics.mean(window_values)) / statistics.stdev(
        window_values
    )
    assert last_row["z_score"] == pytest.approx(expected_z_score, rel=1e-8)
