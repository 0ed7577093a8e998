"""Tests that compare sketches with exact results and evaluate models on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hazardlake import jobs
from hazardlake.defaults import TRAINING_CUTOFF
from hazardlake.plans.gold.vessels import estimate_traffic
from hazardlake.plans.models.fire_confidence import fit_confidence_model
from hazardlake.plans.models.gauges import forecast_heights
from hazardlake.plans.silver.fires import MEASURES, read_detections
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    create_df,
    run_reference_sql,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])


def assert_rank(values, estimate, quantile, tolerance):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    rank_tolerance = tolerance * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


@parametrize_datasets
def test_power_quantiles_are_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in collect_dicts(run_reference_sql(data_dir, "detections_in_regions")):
        if row["frp"] is not None:
            groups[row["region_id"], row["satellite"]].append(row["frp"])
    for row in collect_dicts(jobs.approx_fire_power_quantiles(spark, data_dir)):
        frp_values = groups.pop((row["region_id"], row["satellite"]))
        assert (row["detections"], row["frp_max"]) == (len(frp_values), max(frp_values))
        for percentile in (50, 90, 99):
            assert_rank(frp_values, row[f"frp_p{percentile}"], percentile / 100, 0.005)
    assert not groups


@parametrize_datasets
def test_delay_quantiles_are_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in collect_dicts(run_reference_sql(data_dir, "judged_messages")):
        if not row["faults"]:
            arrived_at = row["arrived_at"].astimezone(UTC)
            groups[row["table_name"], arrived_at.date()].append(
                (arrived_at - row["event_time"]).total_seconds()
            )
    for row in collect_dicts(jobs.approx_delivery_delay(spark, data_dir)):
        delays = groups.pop((row["table_name"], row["arrival_date"]))
        assert (row["row_count"], row["over_24h"]) == (
            len(delays),
            sum(delay > 86400 for delay in delays),
        )
        for percentile in (50, 95, 99):
            assert_rank(delays, row[f"delay_p{percentile}_s"], percentile / 100, 0.002)
    assert not groups


@parametrize_datasets
def test_approx_vessel_counts_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    vessels_by_region_day = defaultdict(set)
    boxes = collect_dicts(run_reference_sql(data_dir, "region_boxes"))
    for row in collect_dicts(run_reference_sql(data_dir, "judged_positions")):
        for box in [] if row["faults"] else boxes:
            if (
                box["south"] <= row["lat"] < box["north"]
                and box["west"] <= row["lon"] < box["east"]
            ):
                vessels_by_region_day[
                    box["region_id"], row["observed_at"].astimezone(UTC).date()
                ].add(row["vessel_id"])
    estimates = collect_dicts(jobs.approx_region_vessel_counts(spark, data_dir))
    assert sorted(
        (row["region_id"], row["traffic_date"]) for row in estimates
    ) == sorted(vessels_by_region_day)
    for row in estimates:
        daily_vessels = [
            vessels_by_region_day[
                row["region_id"], row["traffic_date"] - timedelta(days=lag)
            ]
            for lag in range(7)
        ]
        assert row["vessels_day"] == pytest.approx(
            len(daily_vessels[0]), rel=0.05, abs=2
        )
        assert row["vessels_week"] == pytest.approx(
            len(set().union(*daily_vessels)), rel=0.05, abs=2
        )


def test_approx_vessel_counts_are_within_tolerance_at_high_cardinality(spark):
    # Each day has 100,000 vessels, half of which overlap with the previous day.
    day = F.floor(F.col("id") / 100_000).cast("int")
    positions_df = spark.range(300_000).select(
        (F.col("id") - 50_000 * day).cast("string").alias("vessel_id"),
        F.date_from_unix_date(day).alias("event_day"),
        *(F.lit(0.5).alias(name) for name in ("lat", "lon")),
    )
    traffic_df = estimate_traffic(
        positions_df,
        create_df(spark, "watch_region", [(1, "", 0.0, 1.0, 0.0, 1.0, True)]),
    )
    rows = collect_dicts(traffic_df.orderBy("traffic_date"))
    assert [row["vessels_day"] for row in rows] == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert [row["vessels_week"] for row in rows] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.03
    )


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    rows_with_actuals = [
        row
        for row in collect_dicts(jobs.gauge_height_forecast(spark, sample_dir))
        if row["actual_height"] is not None
    ]

    def compute_l2_error(column):
        return math.dist(
            [row[column] for row in rows_with_actuals],
            [row["actual_height"] for row in rows_with_actuals],
        )

    assert len(rows_with_actuals) >= 500
    assert compute_l2_error("forecast_height") <= 0.8 * compute_l2_error("gauge_height")


def test_every_holdout_reading_gets_forecast_and_actual_height(spark, awkward_dir):
    readings = collect_dicts(run_reference_sql(awkward_dir, "measured_readings"))
    heights = {
        (row["station_id"], row["observed_at"].astimezone(UTC)): row["value"]
        for row in readings
        if row["metric"] == "gauge_height"
    }
    expected = [
        (
            station_id,
            observed_at,
            height,
            heights.get((station_id, observed_at + timedelta(hours=6))),
        )
        for (station_id, observed_at), height in heights.items()
        if observed_at >= TRAINING_CUTOFF
    ]
    forecasts = jobs.gauge_height_forecast(spark, awkward_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast_height"), expected)
    assert all(map(math.isfinite, forecasts["forecast_height"].to_pylist()))


def test_forecast_has_no_leakage_from_future_readings(spark):
    def get_first_forecast(future_offset):
        rows = [
            (
                "s",
                "gauge_height",
                at(hours=hour),
                math.sin(hour / 9) + future_offset * (hour > 100),
                0.0,
                0.0,
            )
            for hour in range(0, 130, 2)
        ]
        schema = "station_id string, metric string, observed_at timestamp, value double, lat double, lon double"
        first_row = (
            forecast_heights(
                create_df(spark, schema, rows), training_ends=at(hours=100)
            )
            .orderBy("observed_at")
            .first()
        )
        return first_row["forecast_height"]

    assert get_first_forecast(future_offset=0) == pytest.approx(
        get_first_forecast(future_offset=5)
    )


def test_confidence_model_beats_majority_class_baseline(spark, sample_dir):
    rows = collect_dicts(jobs.fire_confidence_model(spark, sample_dir))
    correct_count = sum(
        row["confidence"] == row["predicted_confidence"] for row in rows
    )
    majority_count = max(Counter(row["confidence"] for row in rows).values())
    assert len(rows) >= 1000
    assert (correct_count - majority_count) / len(rows) >= 0.12


def test_confidence_model_is_partition_independent_and_predicts_without_labels(
    spark, awkward_dir
):
    detections_df = read_detections(spark, awkward_dir)
    model = fit_confidence_model(detections_df)
    assert fit_confidence_model(detections_df.repartition(5)) == model
    predictions = [
        row["predicted_confidence"]
        for row in collect_dicts(model.predict(detections_df.drop("confidence")))
    ]
    assert len(predictions) == detections_df.count() and set(predictions) <= {
        "l",
        "n",
        "h",
    }


def test_confidence_model_predicts_nominal_without_training_rows(spark, awkward_dir):
    predictions_df = jobs.fire_confidence_model(
        spark, awkward_dir, training_ends=datetime.min
    )
    assert {row["predicted_confidence"] for row in collect_dicts(predictions_df)} == {
        "n"
    }


def test_forecast_is_scale_invariant_and_robust_to_sensor_outliers(spark):
    def run_forecast(scale, *extra_rows):
        hours = range(0, 900, 2)
        rows = [
            ("s", "gauge_height", at(hours=hour), scale * math.sin(hour / 9), 0.0, 0.0)
            for hour in hours
        ]
        schema = "station_id string, metric string, observed_at timestamp, value double, lat double, lon double"
        forecast_df = forecast_heights(
            create_df(spark, schema, [*rows, *extra_rows]), training_ends=at(hours=800)
        )
        return (
            forecast_df.dropna().orderBy("observed_at").toPandas().select_dtypes(float)
            / scale
        )

    large_scale, small_scale = (
        run_forecast(scale)["forecast_height"].tolist() for scale in (500, 1)
    )
    assert large_scale == pytest.approx(small_scale, abs=1e-4)
    faulty_sensor_rows = [
        ("t", "gauge_height", at(hours=hour), 1e300 if hour == 6 else 1.0, 0.0, 0.0)
        for hour in range(0, 20, 2)
    ]
    result_with_outlier = run_forecast(1, *faulty_sensor_rows)
    errors = [
        math.dist(result_with_outlier[name], result_with_outlier["actual_height"])
        for name in ("forecast_height", "gauge_height")
    ]
    assert errors[0] < 0.5 * errors[1]


def test_confidence_model_trains_on_extreme_and_missing_measurements(spark):
    schema = "confidence string, daynight string, " + ", ".join(
        f"{name} double" for name in MEASURES
    )
    rows = [{"confidence": "h", "frp": 1e9 * factor} for factor in (1, 2)] + [
        {"confidence": "l", "frp": 2000.0}
    ] * 3
    detections_df = create_df(
        spark, schema, [*rows, {"confidence": "l", "frp": 2000.0, "scan": 1e308}]
    )
    predictions = collect_dicts(
        fit_confidence_model(detections_df).predict(detections_df)
    )
    assert all(row["predicted_confidence"] == row["confidence"] for row in predictions)
