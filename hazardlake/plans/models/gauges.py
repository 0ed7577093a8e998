"""River gauge models: rating curves that estimate discharge from height, and short-term height forecasts."""

from datetime import datetime, timedelta
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import TRAINING_CUTOFF
from hazardlake.functions.columns import finite_or_null
from hazardlake.functions.times import HOUR, hours_between, timestamp_literal, to_micros
from hazardlake.operators.lookups import skew_safe
from hazardlake.operators.timelines import with_lag
from hazardlake.plans.gold.stations import filter_non_null_readings
from hazardlake.plans.silver.feeds import READINGS, STATION_METRICS, read_clean
from hazardlake.sources.scratch import materialize

MIN_RATING_PAIRS = 10
DISCHARGE_TOLERANCE = 0.25
FORECAST_HORIZON = timedelta(hours=6)

# Over an interval this short, sensor noise is comparable to the real change in height.
NOISE_GAP = timedelta(minutes=15)
# A training example whose norm is this multiple of the geometric mean norm gets a weight of 0.25.
OUTLIER_FACTOR = 30.0

_FEATURES = ("trend", "earlier_trend", "bend", "rising_trend", "rising_bend")


def fit_rating_curves(
    readings: DataFrame, min_pairs: int = MIN_RATING_PAIRS
) -> DataFrame:
    """Fit discharge = coefficient * height ** exponent for each gauge by log-log least squares."""
    metrics = STATION_METRICS["gauge"]
    log_pairs = (
        filter_non_null_readings(readings, *metrics)
        .filter(F.col("value") > 0)
        .groupBy("station_id", "observed_at")
        .agg(
            *(
                F.max(F.when(F.col("metric") == metric, F.log("value"))).alias(metric)
                for metric in metrics
            )
        )
        .dropna()
    )
    height, discharge = metrics
    fits = log_pairs.groupBy("station_id").agg(
        F.count("*").alias("pair_count"),
        F.exp(F.regr_intercept(discharge, height)).alias("coefficient"),
        F.regr_slope(discharge, height).alias("exponent"),
        F.regr_r2(discharge, height).alias("r_squared"),
        ((F.min(height) < F.max(height)) & (F.min(discharge) < F.max(discharge))).alias(
            "varies"
        ),
    )
    return fits.filter(F.col("varies") & (F.col("pair_count") >= min_pairs)).drop(
        "varies"
    )


def estimate_discharges(
    readings: DataFrame, tolerance: float = DISCHARGE_TOLERANCE
) -> DataFrame:
    """Return the reported discharge and the rating curve estimate for each gauge and timestamp.

    Only positive heights get an estimate. A reported discharge is flagged as suspect if its relative
    deviation from the estimate exceeds `tolerance`.
    """
    metrics = STATION_METRICS["gauge"]
    gauge_readings = materialize(filter_non_null_readings(readings, *metrics))
    pivoted = gauge_readings.groupBy("station_id", "observed_at").agg(
        *(
            F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)
            for metric in metrics
        )
    )
    height, reported = map(F.col, metrics)
    estimated = finite_or_null(
        F.when(height > 0, F.col("coefficient") * F.pow(height, "exponent"))
    )
    return pivoted.join(
        skew_safe(fit_rating_curves(gauge_readings)), "station_id", "left"
    ).select(
        *pivoted.columns,
        estimated.alias("rated_discharge"),
        F.coalesce(reported, estimated).alias("filled_discharge"),
        (F.abs(reported - estimated) > tolerance * estimated).alias("is_suspect"),
    )


def forecast_heights(
    readings: DataFrame,
    training_ends: datetime,
    horizon: timedelta = FORECAST_HORIZON,
    noise_gap: timedelta = NOISE_GAP,
    outlier_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Return the forecast and actual gauge height `horizon` after each reading from `training_ends` onwards.

    A single linear model, shared by all gauges, predicts the change in height from the slope and curvature
    of the latest three readings. It is trained only on labels observed before `training_ends`.
    With no training data, it predicts no change.
    """
    heights = filter_non_null_readings(readings, "gauge_height").select(
        "station_id", "observed_at", "value"
    )
    examples = materialize(_with_features(heights, horizon, noise_gap))
    forecast_origin = F.timestamp_micros(
        F.unix_micros("observed_at") - to_micros(horizon)
    )
    labels = examples.select(
        "station_id",
        forecast_origin.alias("observed_at"),
        F.col("value").alias("actual_height"),
    )
    examples = examples.join(labels, ["station_id", "observed_at"], "left")

    is_label_before_cutoff = F.col("observed_at") < timestamp_literal(
        training_ends - horizon
    )
    train_df = examples.filter(is_label_before_cutoff & F.isnotnull("actual_height"))
    weights = _robust_least_squares(
        train_df, _FEATURES, F.col("actual_height") - F.col("value"), outlier_factor
    )
    predicted_change = sum(
        weight * F.col(name) for name, weight in zip(_FEATURES, weights, strict=True)
    )
    return examples.filter(
        F.col("observed_at") >= timestamp_literal(training_ends)
    ).select(
        "station_id",
        "observed_at",
        F.col("value").alias("gauge_height"),
        F.coalesce(finite_or_null(F.col("value") + predicted_change), "value").alias(
            "forecast_height"
        ),
        "actual_height",
    )


def gauge_rating_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each gauge's height-discharge rating curve, used to validate or impute discharge readings."""
    return fit_rating_curves(read_clean(spark, data_dir, READINGS))


def gauge_discharge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rating curves to impute missing discharges and flag reported values that deviate from them."""
    return estimate_discharges(read_clean(spark, data_dir, READINGS))


def gauge_height_forecast(
    spark: SparkSession, data_dir: str, *, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast gauge heights six hours ahead, for early flood warning."""
    return forecast_heights(read_clean(spark, data_dir, READINGS), training_ends)


def _with_features(
    heights: DataFrame, horizon: timedelta, noise_gap: timedelta
) -> DataFrame:
    """Add slope and curvature features, in metres over the horizon so they are comparable across sampling rates."""
    lagged = with_lag(
        heights,
        ["station_id"],
        ["observed_at"],
        ["observed_at", "value"],
        ("previous", "earlier"),
    )
    current = F.struct("observed_at", "value")

    def horizons_between(start: Column, end: Column) -> Column:
        return hours_between(start["observed_at"], end["observed_at"]) / (
            horizon / HOUR
        )

    def regularised_rate(change: Column, interval: Column) -> Column:
        # Use a ridge estimate so that noise between closely spaced readings does not produce extreme rates.
        return change * interval / (interval**2 + (noise_gap / horizon) ** 2)

    def slope(start: Column, end: Column) -> Column:
        return regularised_rate(
            end["value"] - start["value"], horizons_between(start, end)
        )

    trend = slope(F.col("previous"), current)
    earlier_trend = slope(F.col("earlier"), F.col("previous"))
    curvature = regularised_rate(
        trend - earlier_trend, horizons_between(F.col("earlier"), current)
    )
    # Rivers rise faster than they fall, so rising trends get their own features.
    features = (
        trend,
        earlier_trend,
        curvature,
        F.when(trend > 0, trend),
        F.when(trend > 0, curvature),
    )
    filled = (
        F.coalesce(finite_or_null(col), F.lit(0.0)).alias(name)
        for name, col in zip(_FEATURES, features, strict=True)
    )
    return lagged.select(*heights.columns, *filled)


def _robust_least_squares(
    examples: DataFrame,
    features: tuple[str, ...],
    target: Column,
    outlier_factor: float,
) -> list[float]:
    """Solve the weighted normal equations, collecting only a few aggregates to the driver.

    An outlier's weight decays with the fourth power of its norm, so a faulty sensor has little effect on the fit.
    """
    terms = [*map(F.col, features), target]
    norm_df = examples.withColumn("_size", finite_or_null(reduce(F.hypot, terms)))
    scale = norm_df.agg(F.exp(F.avg(F.log("_size")))).first()[0] or 1.0
    weighted = [
        term / scale / (1 + (F.col("_size") / (outlier_factor * scale)) ** 2)
        for term in terms
    ]
    sums = norm_df.agg(
        *(
            F.sum(finite_or_null(feature * term))
            for feature in weighted[:-1]
            for term in weighted
        )
    ).first()
    augmented_matrix = np.array([total or 0.0 for total in sums]).reshape(
        len(features), len(terms)
    )
    return np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-9
    )[0].tolist()
