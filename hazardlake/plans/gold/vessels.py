"""Vessel region visits, traffic estimates and track plausibility checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import is_true
from hazardlake.functions.geo import distance_km
from hazardlake.functions.times import EVENT_DAY, HOUR, seconds_between
from hazardlake.operators.proximity import SearchRadius
from hazardlake.operators.regions import join_regions, with_region_ids
from hazardlake.operators.timelines import find_runs, with_lag
from hazardlake.plans.silver.feeds import POSITIONS, read_clean, get_valid_messages
from hazardlake.sources.inputs import read_input

VESSEL_PROXIMITY = SearchRadius(radius_km=100, window=HOUR)
MAX_REPORTING_GAP = timedelta(hours=12)

# No ship reaches this speed. Jumps of up to JUMP_MIN_KM are treated as positioning noise.
JUMP_KM_PER_HOUR = 110
JUMP_MIN_KM = 5


def vessel_points(positions: DataFrame) -> DataFrame:
    """Project positions to the input schema of `proximity_join`."""
    return positions.select(
        "vessel_id", "lat", "lon", F.col("observed_at").alias("at"), EVENT_DAY
    )


def find_region_visits(
    positions: DataFrame, regions: DataFrame, max_gap: timedelta = MAX_REPORTING_GAP
) -> DataFrame:
    """Sessionise vessel positions into region visits, split by a position outside the region or a gap over `max_gap`."""
    tagged = with_region_ids(positions, regions)
    return find_runs(
        tagged, ["vessel_id"], "observed_at", F.col("region_ids"), max_gap
    ).select(
        "vessel_id",
        F.col("label").alias("region_id"),
        F.col("first_at").alias("entered_at"),
        F.col("last_at").alias("last_seen_at"),
        F.col("row_count").alias("position_count"),
        seconds_between("first_at", "last_at").alias("duration_s"),
    )


def aggregate_daily_tracks(
    positions: DataFrame, max_gap: timedelta = MAX_REPORTING_GAP
) -> DataFrame:
    """Aggregate distance, reporting gaps and implausible jumps per vessel and day, using each segment's end date."""
    segments = with_lag(
        positions, ["vessel_id"], ["observed_at"], ["observed_at", "lat", "lon"]
    ).select(
        "vessel_id",
        F.col(EVENT_DAY).alias("track_date"),
        distance_km("previous.lat", "previous.lon", "lat", "lon").alias("km"),
        seconds_between("previous.observed_at", "observed_at").alias("seconds"),
    )
    km, seconds = F.col("km"), F.col("seconds")
    is_jump = is_true(
        (km > JUMP_MIN_KM) & (km / (seconds / HOUR.total_seconds()) > JUMP_KM_PER_HOUR)
    )
    return segments.groupBy("vessel_id", "track_date").agg(
        F.count("*").alias("position_count"),
        F.count_if(is_jump).alias("jump_count"),
        F.count_if(seconds > max_gap.total_seconds()).alias("silence_count"),
        F.max(seconds).alias("longest_gap_s"),
        F.coalesce(F.sum(F.when(~is_jump, km)), F.lit(0.0)).alias("distance_km"),
    )


def estimate_traffic(
    positions: DataFrame, regions: DataFrame, days: int = 7, precision: int = 14
) -> DataFrame:
    """Estimate distinct vessels per region, daily and over a trailing window of `days` days.

    Positions are read once into one HyperLogLog sketch per region and day, with a standard error of
    about 1.04 / sqrt(2**`precision`). The trailing estimate uses a union of the daily sketches.
    """
    daily_sketches = (
        join_regions(positions, regions)
        .groupBy("region_id", EVENT_DAY)
        .agg(F.hll_sketch_agg("vessel_id", precision).alias("sketch"))
    )
    is_same_day = F.col(EVENT_DAY) == F.col("traffic_date")
    return (
        daily_sketches.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .withColumn("traffic_date", F.date_add(EVENT_DAY, "later"))
        .groupBy("region_id", "traffic_date")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "vessels_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vessels_week"),
        )
        .filter(F.isnotnull("vessels_day"))
        .withColumn("vessels_week", F.greatest("vessels_week", "vessels_day"))
    )


def region_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every vessel position with the watched regions that contain it."""
    tagged = with_region_ids(
        read_clean(spark, data_dir, POSITIONS),
        read_input(spark, data_dir, "watch_region"),
    )
    return tagged.select(
        "vessel_id",
        "observed_at",
        "region_ids",
        F.array_size("region_ids").alias("region_count"),
    )


def vessel_region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each vessel was in each watched region, and for how long."""
    return find_region_visits(
        read_clean(spark, data_dir, POSITIONS),
        read_input(spark, data_dir, "watch_region"),
    )


def vessel_track_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each vessel's daily track for long reporting gaps and implausible position jumps."""
    return aggregate_daily_tracks(read_clean(spark, data_dir, POSITIONS))


def approx_region_vessel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels per watched region, daily and over the trailing week."""
    # HyperLogLog sketches ignore duplicates, so skip deduplicating the largest feed.
    positions = get_valid_messages(
        read_input(spark, data_dir, POSITIONS.table_name), POSITIONS
    )
    return estimate_traffic(positions, read_input(spark, data_dir, "watch_region"))
