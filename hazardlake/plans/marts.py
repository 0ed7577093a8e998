"""Build the business dashboard's Gold data marts from Silver and compute its headline metrics."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import AS_OF
from hazardlake.functions.columns import union_all
from hazardlake.functions.times import timestamp_literal
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.plans.gold.disasters import count_corroborating_observations
from hazardlake.plans.gold.fires import aggregate_activity_by_region
from hazardlake.plans.gold.observations import CleanSources
from hazardlake.plans.gold.quakes import RECENT_PERIOD, compute_vessel_exposure
from hazardlake.plans.gold.stations import (
    detect_buoy_anomalies,
    compute_flood_status,
    read_rules_and_regions,
)
from hazardlake.sources.lake import Lake


def publish_marts(
    lake: Lake,
    silver: CleanSources,
    rules: DataFrame,
    regions: DataFrame,
    as_of: datetime,
) -> None:
    """Build and publish the five Gold marts concurrently, one per business question."""
    mart_builders = {
        "quake_vessel_exposure": lambda: compute_vessel_exposure(
            silver.quakes, silver.positions, as_of
        ),
        "buoy_anomalies": lambda: detect_buoy_anomalies(
            silver.readings, silver.positions, rules, regions
        ),
        "gauge_flood_status": lambda: compute_flood_status(
            silver.readings, rules, regions, as_of
        ),
        "fire_activity": lambda: aggregate_activity_by_region(
            silver.detections, regions, as_of
        ),
        "fact_disaster_corroboration": lambda: count_corroborating_observations(
            silver, as_of
        ),
    }

    def publish(name: str) -> None:
        lake.publish("gold", name, mart_builders[name]())

    run_concurrently(lake.spark, *(partial(publish, name) for name in mart_builders))


def compute_headline_metrics(lake: Lake, as_of: datetime) -> DataFrame:
    """Compute one metric per dashboard tile from the published marts."""
    observed_at = F.col("observed_at")
    is_recent = (observed_at > timestamp_literal(as_of - RECENT_PERIOD)) & (
        observed_at <= timestamp_literal(as_of)
    )
    tiles = {
        "recent_significant_quakes": (
            "quake_vessel_exposure",
            "event_id",
            F.col("is_recent"),
        ),
        "recently_anomalous_buoys": ("buoy_anomalies", "station_id", is_recent),
        "gauges_in_flood": (
            "gauge_flood_status",
            "station_id",
            F.col("flood_status") == "above",
        ),
        "regions_with_active_fire": ("fire_activity", "region_id", F.col("is_active")),
        "serious_active_disasters": (
            "fact_disaster_corroboration",
            "event_id",
            F.lit(True),
        ),
    }
    return union_all(
        lake.read("gold", table)
        .filter(condition)
        .agg(F.lit(tile).alias("tile"), F.count_distinct(id_column).alias("figure"))
        for tile, (table, id_column, condition) in tiles.items()
    )


def business_dashboard(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the five Gold marts from the lake's Silver tables and return the headline metrics."""
    lake = Lake(spark, lake_dir)
    publish_marts(
        lake,
        CleanSources.publish(lake, data_dir),
        *read_rules_and_regions(spark, data_dir),
        as_of
    )
    return compute_headline_metrics(lake, as_of)
