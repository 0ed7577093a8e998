"""Trend, anomaly and flood detection for river gauges and ocean buoys."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.defaults import AS_OF
from hazardlake.functions.columns import first_match
from hazardlake.functions.times import (
    hours_between,
    timestamp_literal,
    utc_day,
    utc_midnight,
)
from hazardlake.operators.nearby import summarise_nearby
from hazardlake.operators.proximity import SearchRadius
from hazardlake.operators.rules import (
    get_current_rules,
    normalise_rules,
    with_min_thresholds,
)
from hazardlake.operators.timelines import find_runs
from hazardlake.operators.trailing import (
    BASELINE_SLICES,
    filter_latest_window,
    with_baseline,
    with_rate_of_change,
)
from hazardlake.plans.gold.vessels import VESSEL_PROXIMITY, vessel_points
from hazardlake.plans.silver.feeds import (
    POSITIONS,
    READINGS,
    STATION_METRICS,
    read_clean,
)
from hazardlake.sources.inputs import read_input
from hazardlake.sources.scratch import checkpoint

BASELINE_PERIOD = timedelta(days=7)
RISE_PERIOD = timedelta(hours=6)
DEFAULT_Z_LIMIT = 3.0
NEAR_FLOOD_RATIO = 0.9

STATION_SERIES_KEY = ("station_id", "metric")


def filter_non_null_readings(readings: DataFrame, *metrics: str) -> DataFrame:
    """Return readings with a non-null value, restricted to `metrics` if any are given."""
    filtered = readings.filter(F.col("metric").isin(*metrics)) if metrics else readings
    return filtered.filter(F.isnotnull("value")).select(
        *READINGS.key, "value", "lat", "lon"
    )


def read_rules_and_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return get_current_rules(read_input(spark, data_dir, "alert_rule_log")), read_input(
        spark, data_dir, "watch_region"
    )


def get_midnight_snapshots(
    readings: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Snapshot each series at the last `days` UTC midnights up to `as_of`, forward-filling with no age limit."""
    end_date = utc_day(timestamp_literal(as_of))
    previous_microsecond = F.timestamp_micros(F.unix_micros("observed_at") - 1)
    valid_from = F.greatest(
        F.date_add(utc_day(previous_microsecond), 1), F.date_sub(end_date, days - 1)
    )
    daily = (
        filter_non_null_readings(readings)
        .filter(F.col("observed_at") <= utc_midnight(end_date))
        .groupBy(*STATION_SERIES_KEY, valid_from.alias("first_shown"))
        .agg(
            F.max("observed_at").alias("observed_at"),
            F.max_by("value", "observed_at").alias("value"),
        )
    )
    next_valid_from = F.lead("first_shown").over(
        Window.partitionBy(*STATION_SERIES_KEY).orderBy("first_shown")
    )
    snapshots = daily.withColumn(
        "last_shown", F.coalesce(F.date_sub(next_valid_from, 1), end_date)
    )
    snapshots = snapshots.withColumn(
        "day", F.explode(F.sequence("first_shown", "last_shown"))
    )
    midnight = utc_midnight("day")
    age = hours_between("observed_at", midnight)
    return snapshots.select(
        *STATION_SERIES_KEY,
        midnight.alias("as_of"),
        "observed_at",
        "value",
        age.alias("age_hours"),
    )


def detect_buoy_anomalies(
    readings: DataFrame,
    positions: DataFrame,
    rules: DataFrame,
    regions: DataFrame,
    lookback: timedelta = BASELINE_PERIOD,
    reach: SearchRadius = VESSEL_PROXIMITY,
    slices: int = BASELINE_SLICES,
) -> DataFrame:
    """Return buoy readings whose absolute z-score reaches the configured limit, along with nearby vessels."""
    buoy_readings = filter_non_null_readings(readings, *STATION_METRICS["buoy"])
    scored = with_baseline(
        buoy_readings,
        STATION_SERIES_KEY,
        "observed_at",
        "value",
        lookback,
        slices=slices,
    )
    min_z_limit = (
        normalise_rules(rules)
        .filter(F.col("metric") == "buoy_z")
        .agg(F.min("threshold"))
        .scalar()
    )
    candidates = scored.filter(
        _is_anomalous(F.least(min_z_limit, F.lit(DEFAULT_Z_LIMIT)))
    )
    with_limits = with_min_thresholds(candidates, rules, regions, {"z_limit": "buoy_z"})
    anomalies = checkpoint(
        with_limits.fillna({"z_limit": DEFAULT_Z_LIMIT}).filter(
            _is_anomalous(F.col("z_limit"))
        )
    )

    buoys = anomalies.select(
        *STATION_SERIES_KEY, "lat", "lon", F.col("observed_at").alias("at")
    )
    nearby = (
        summarise_nearby(buoys, vessel_points(positions), reach)
        .groupBy(*STATION_SERIES_KEY, F.col("at").alias("observed_at"))
        .agg(F.sort_array(F.collect_set("vessel_id")).alias("vessel_ids"))
    )
    vessel_ids = F.coalesce("vessel_ids", F.array().cast("array<string>"))
    return anomalies.join(nearby, list(READINGS.key), "left").select(
        *READINGS.key,
        *("value", "baseline_mean", "z_score", "z_limit"),
        F.array_size(vessel_ids).cast("bigint").alias("vessel_count"),
        vessel_ids.alias("vessel_ids"),
    )


def compute_flood_status(
    readings: DataFrame,
    rules: DataFrame,
    regions: DataFrame,
    as_of: datetime,
    rise_period: timedelta = RISE_PERIOD,
) -> DataFrame:
    """Return each gauge's latest height, discharge and rate of rise, with its flood status under the alert rules."""
    history = filter_non_null_readings(readings, *STATION_METRICS["gauge"]).filter(
        F.col("observed_at") <= timestamp_literal(as_of)
    )
    recent = filter_latest_window(
        history, STATION_SERIES_KEY, "observed_at", rise_period
    )

    def get_latest(metric: str, column: str) -> Column:
        return F.max_by(column, F.when(F.col("metric") == metric, F.col("observed_at")))

    gauges = (
        with_rate_of_change(
            recent, STATION_SERIES_KEY, "observed_at", "value", rise_period
        )
        .groupBy("station_id")
        .agg(
            *(
                get_latest("gauge_height", name).alias(name)
                for name in ("observed_at", "lat", "lon")
            ),
            *(
                get_latest(metric, "value").alias(metric)
                for metric in STATION_METRICS["gauge"]
            ),
            get_latest("gauge_height", "change_per_hour").alias("rise_per_hour"),
        )
        .filter(F.isnotnull("gauge_height"))
    )
    with_limits = with_min_thresholds(
        gauges,
        rules,
        regions,
        {"threshold": "gauge_height", "rise_limit": "gauge_rise"},
    )
    height = F.col("gauge_height")
    threshold = F.col("threshold")
    status = first_match(
        {
            "no_rule": threshold.isNull(),
            "above": height >= threshold,
            "near": height >= NEAR_FLOOD_RATIO * threshold,
            "rising_fast": F.col("rise_per_hour") >= F.col("rise_limit"),
        },
        otherwise="normal",
    )
    return with_limits.select(
        *(
            "station_id",
            "observed_at",
            "gauge_height",
            "discharge",
            "rise_per_hour",
            "threshold",
            "rise_limit",
        ),
        (height - threshold).alias("margin"),
        status.alias("flood_status"),
    )


def find_flood_episodes(
    readings: DataFrame, rules: DataFrame, regions: DataFrame
) -> DataFrame:
    """Find runs of consecutive gauge heights at or above the threshold. Each ends at the next reading below it."""
    heights = with_min_thresholds(
        filter_non_null_readings(readings, "gauge_height"),
        rules,
        regions,
        {"threshold": "gauge_height"},
    )
    flood_labels = F.when(F.col("value") >= F.col("threshold"), F.array(F.lit(True)))
    peak_sort_key = F.struct(
        "value", (-F.unix_micros("observed_at")).alias("earliness"), "observed_at"
    )
    return find_runs(
        heights,
        ["station_id"],
        "observed_at",
        flood_labels,
        maxima={"peak": peak_sort_key},
    ).select(
        "station_id",
        F.col("first_at").alias("started_at"),
        F.col("next_at").alias("ended_at"),
        F.col("row_count").alias("reading_count"),
        F.col("peak.value").alias("peak_height"),
        F.col("peak.observed_at").alias("peak_at"),
    )


def rolling_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: timedelta = BASELINE_PERIOD,
    slices: int = BASELINE_SLICES
) -> DataFrame:
    """Score each gauge and buoy reading against its station's rolling baseline (the prior week by default)."""
    readings = filter_non_null_readings(read_clean(spark, data_dir, READINGS)).drop(
        "lat", "lon"
    )
    scored = with_baseline(
        readings, STATION_SERIES_KEY, "observed_at", "value", lookback, slices=slices
    )
    return scored.withColumn("is_anomaly", _is_anomalous(F.lit(DEFAULT_Z_LIMIT)))


def gauge_rate_of_change(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: timedelta = RISE_PERIOD,
    slices: int = 1
) -> DataFrame:
    """Compute each gauge reading's hourly rate of change over the lookback window."""
    readings = filter_non_null_readings(
        read_clean(spark, data_dir, READINGS), *STATION_METRICS["gauge"]
    ).drop("lat", "lon")
    return with_rate_of_change(
        readings, STATION_SERIES_KEY, "observed_at", "value", lookback, slices
    )


def latest_observation(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, days: int = 21
) -> DataFrame:
    """Return each station's latest value as of every recent midnight, by observation time."""
    return get_midnight_snapshots(read_clean(spark, data_dir, READINGS), as_of, days)


def buoy_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: SearchRadius = VESSEL_PROXIMITY,
    slices: int = BASELINE_SLICES
) -> DataFrame:
    """Find anomalous wave heights and pressures, and the vessels in the area at the time."""
    readings = read_clean(spark, data_dir, READINGS)
    positions = read_clean(spark, data_dir, POSITIONS)
    rules, regions = read_rules_and_regions(spark, data_dir)
    return detect_buoy_anomalies(
        readings, positions, rules, regions, reach=reach, slices=slices
    )


def gauge_flood_status(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which river gauges are near or above their flood threshold, or rising unusually fast."""
    return compute_flood_status(
        read_clean(spark, data_dir, READINGS),
        *read_rules_and_regions(spark, data_dir),
        as_of,
    )


def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gauge heights into flood episodes with a start, an end and a peak."""
    return find_flood_episodes(
        read_clean(spark, data_dir, READINGS), *read_rules_and_regions(spark, data_dir)
    )


def _is_anomalous(z_limit: Column) -> Column:
    # Round so that the result for a score exactly at the limit does not depend on floating-point summation order.
    return F.round(F.abs("z_score"), 6) >= z_limit
