"""Vessel exposure to earthquakes and earthquake sequence clustering."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import AS_OF
from hazardlake.functions.columns import first_match, zero_if_null
from hazardlake.functions.times import timestamp_literal
from hazardlake.operators.clustering import with_clusters
from hazardlake.operators.lookups import skew_safe
from hazardlake.operators.nearby import summarise_nearby
from hazardlake.operators.proximity import SearchRadius, nearest_in_time, proximity_join
from hazardlake.plans.gold.vessels import VESSEL_PROXIMITY, vessel_points
from hazardlake.plans.silver.feeds import POSITIONS, QUAKES, read_clean
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import checkpoint

SIGNIFICANT_MAGNITUDE = 5.0
RECENT_PERIOD = timedelta(hours=72)
VESSEL_EXPOSURE_PROXIMITY = SearchRadius(radius_km=100, window=timedelta(hours=6))
SEQUENCE_PROXIMITY = SearchRadius(radius_km=50, window=timedelta(hours=24))


def quake_points(quakes: DataFrame, *extra_columns: str) -> DataFrame:
    """Project quakes to the input schema of `proximity_join`."""
    return quakes.select(
        "event_id", "lat", "lon", F.col("event_ts").alias("at"), *extra_columns
    )


def find_quake_vessel_pairs(
    quakes: DataFrame, positions: DataFrame, reach: SearchRadius = VESSEL_PROXIMITY
) -> DataFrame:
    """Join each quake to the positions within `reach`. `gap_s` is negative if the position precedes the quake."""
    return proximity_join(quake_points(quakes), vessel_points(positions), reach).select(
        "event_id",
        "vessel_id",
        F.col("point.at").alias("observed_at"),
        "distance_km",
        "gap_s",
    )


def compute_vessel_exposure(
    quakes: DataFrame,
    positions: DataFrame,
    as_of: datetime,
    min_magnitude: float = SIGNIFICANT_MAGNITUDE,
    reach: SearchRadius = VESSEL_PROXIMITY,
) -> DataFrame:
    """Count the positions and vessels within `reach` of each significant quake, keeping quakes with no matches."""
    quake_columns = ("event_id", "event_ts", "lat", "lon", "magnitude", "depth_km")
    significant = checkpoint(
        quakes.filter(F.col("magnitude") >= min_magnitude).select(*quake_columns)
    )
    nearby = (
        summarise_nearby(quake_points(significant), vessel_points(positions), reach)
        .groupBy("event_id")
        .agg(
            F.sum("point_count").alias("position_count"),
            F.count_distinct("vessel_id").alias("vessel_count"),
            F.min("nearest_gap_s").alias("nearest_gap_s"),
        )
    )
    event_ts = F.col("event_ts")
    return significant.join(nearby, "event_id", "left").select(
        *quake_columns,
        (
            (event_ts > timestamp_literal(as_of - RECENT_PERIOD))
            & (event_ts <= timestamp_literal(as_of))
        ).alias("is_recent"),
        zero_if_null("position_count"),
        zero_if_null("vessel_count"),
        "nearest_gap_s",
    )


def find_nearest_observations(
    quakes: DataFrame,
    positions: DataFrame,
    reach: SearchRadius = VESSEL_EXPOSURE_PROXIMITY,
) -> DataFrame:
    """Return the position within `reach` that is closest in time to each quake, or nulls if there is none."""
    nearest = nearest_in_time(
        quake_points(quakes), vessel_points(positions), reach, "event_id", "vessel_id"
    )
    return (
        quakes.select("event_id")
        .join(nearest, "event_id", "left")
        .withColumnRenamed("at", "observed_at")
    )


def assign_sequences(
    quakes: DataFrame, reach: SearchRadius = SEQUENCE_PROXIMITY
) -> DataFrame:
    """Cluster quakes into sequences and return each quake's main shock, sequence size and role."""
    clustered = with_clusters(quake_points(quakes, "magnitude"), reach)
    main_shock_sort_key = F.struct(
        F.isnull("magnitude"), -F.col("magnitude"), "at", "event_id"
    )
    summaries = clustered.groupBy("cluster").agg(
        F.min(main_shock_sort_key).alias("main"), F.count("*").alias("sequence_size")
    )
    role = first_match(
        {
            "main": F.col("event_id") == F.col("main.event_id"),
            "foreshock": F.col("at") < F.col("main.at"),
        },
        otherwise="aftershock",
    )
    return clustered.join(skew_safe(summaries), "cluster").select(
        "event_id",
        F.col("main.event_id").alias("main_event_id"),
        "sequence_size",
        role.alias("role"),
    )


def quake_vessel_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    min_magnitude: float = SIGNIFICANT_MAGNITUDE,
    reach: SearchRadius = VESSEL_PROXIMITY,
) -> DataFrame:
    """List significant earthquakes, flag the recent ones, and count the vessels near each at the time."""
    quakes = read_clean(spark, data_dir, QUAKES)
    positions = read_clean(spark, data_dir, POSITIONS)
    return compute_vessel_exposure(quakes, positions, as_of, min_magnitude, reach)


def event_vessel_proximity(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    reach: SearchRadius = VESSEL_PROXIMITY,
) -> DataFrame:
    """Build the bridge table between earthquakes and the vessel positions near them."""
    pairs = find_quake_vessel_pairs(
        read_clean(spark, data_dir, QUAKES),
        read_clean(spark, data_dir, POSITIONS),
        reach,
    )
    return Lake(spark, lake_dir).publish("gold", "bridge_event_vessel_proximity", pairs)


def nearest_vessel_observation(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: SearchRadius = VESSEL_EXPOSURE_PROXIMITY,
) -> DataFrame:
    """For each earthquake, find the nearby vessel position that is closest in time, before or after."""
    return find_nearest_observations(
        read_clean(spark, data_dir, QUAKES),
        read_clean(spark, data_dir, POSITIONS),
        reach,
    )


def quake_sequences(
    spark: SparkSession, data_dir: str, *, reach: SearchRadius = SEQUENCE_PROXIMITY
) -> DataFrame:
    """Cluster earthquakes into sequences so that aftershocks are not treated as separate hazards."""
    return assign_sequences(read_clean(spark, data_dir, QUAKES), reach)
