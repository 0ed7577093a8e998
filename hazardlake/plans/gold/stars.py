"""Star schemas for fires, vessels, stations and disasters.

Each surrogate key is a hash of the natural key, so it is stable across rebuilds and fact tables can
derive it without joining the dimension.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all
from hazardlake.functions.times import EVENT_DAY, utc_day
from hazardlake.operators.checks import validate_dimension_keys
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.regions import join_regions, with_region_ids
from hazardlake.plans.gold.facts import Source, publish_fact
from hazardlake.plans.gold.fires import UNASSIGNED
from hazardlake.plans.silver.feeds import (
    ARRIVAL_ORDER,
    POSITIONS,
    READINGS,
    STATION_METRICS,
    UPDATES,
    level_rank,
    read_clean,
)
from hazardlake.plans.silver.fires import DETECTION_KEY, read_detections
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake


class StarSchema(NamedTuple):
    """A published dimension table and its fact table."""

    dimension: DataFrame
    fact: DataFrame


def dimension_key(dimension: str, natural_key: str) -> Column:
    """Build the surrogate key column `<dimension>_key`. A null natural key maps to its own non-null key."""
    return F.md5(
        F.concat_ws(":", F.lit(dimension), F.col(natural_key).cast("string"))
    ).alias(f"{dimension}_key")


def publish_fire_star(
    lake: Lake, detections: Source, regions: DataFrame, unassigned_member: bool = True
) -> StarSchema:
    """Publish the fire star schema, with one fact row per detection and containing region.

    Detections outside all regions map to the "unassigned" member, or get a null key if `unassigned_member` is false.
    """
    region_key, members = dimension_key("region", "region_id"), regions
    if unassigned_member:
        unassigned = lake.spark.range(1, numPartitions=1).select(
            F.lit(UNASSIGNED).alias("region_name")
        )
        members = union_all([regions, unassigned])
    else:
        region_key = F.when(F.isnotnull("region_id"), region_key).alias("region_key")

    def build_fact_rows(df: DataFrame) -> DataFrame:
        return join_regions(df, regions, "left").select(
            region_key,
            *DETECTION_KEY,
            "cell",
            "satellite",
            "confidence",
            "frp",
            utc_day("detected_at").alias(EVENT_DAY),
        )

    published = run_concurrently(
        lake.spark,
        lambda: lake.publish("gold", "dim_region", members.select(region_key, "*")),
        lambda: publish_fact(
            lake, "fact_fire_detection", detections, build_fact_rows, members
        ),
    )
    return _validate_star(StarSchema(*published), "region_key")


def publish_vessel_star(lake: Lake, positions: Source) -> StarSchema:
    """Publish the vessel star schema. Few reports include a name, so the dimension uses the latest non-null one."""
    columns = (
        dimension_key("vessel", "vessel_id"),
        *("vessel_id", "observed_at", "lat", "lon", "cell", "speed_knots"),
        F.col("vessel_name").alias("reported_name"),
        EVENT_DAY,
    )
    fact = publish_fact(
        lake, "fact_vessel_position", positions, lambda df: df.select(*columns)
    )
    observed_at = F.col("observed_at")
    # Aggregating strings forces a sort, so aggregate the names separately, using only rows that have one.
    named_positions = fact.filter(F.isnotnull("reported_name"))
    names = named_positions.groupBy("vessel_id").agg(
        F.max_by("reported_name", observed_at).alias("vessel_name")
    )
    tracks = fact.groupBy("vessel_id").agg(
        F.min(observed_at).alias("first_seen_at"),
        F.max(observed_at).alias("last_seen_at"),
        F.max_by("lat", observed_at).alias("last_lat"),
        F.max_by("lon", observed_at).alias("last_lon"),
        F.count("*").alias("fact_rows"),
        F.count_distinct("cell").alias("cell_count"),
    )
    vessels = tracks.join(names, "vessel_id", "left").select(
        "vessel_id",
        dimension_key("vessel", "vessel_id"),
        "vessel_name",
        *tracks.columns[1:],
    )
    return _validate_star(
        StarSchema(lake.publish("gold", "dim_vessel", vessels), fact), "vessel_key"
    )


def build_station_dimension(readings: DataFrame) -> DataFrame:
    """Return one row per station, with the kind, name and location from its latest reading."""
    latest = greatest_per_key(readings, ["station_id"], ["observed_at", *ARRIVAL_ORDER])
    return latest.select(
        dimension_key("station", "station_id"),
        *("station_id", "station_kind", "station_name"),
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lon"),
    )


def publish_station_star(lake: Lake, readings: DataFrame, kind: str) -> StarSchema:
    """Publish the gauge or buoy star schema, with one fact row per station and timestamp and a column per metric.

    Each fact row also stores the station attributes from its latest message, and the dimension is derived from those.
    """
    metrics = STATION_METRICS[kind]
    fact_rows = (
        readings.filter(F.col("metric").isin(*metrics))
        .groupBy("station_id", "observed_at")
        .agg(
            *(
                F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)
                for metric in metrics
            ),
            F.max(
                F.struct(*ARRIVAL_ORDER, "station_kind", "station_name", "lat", "lon")
            ).alias("reported"),
        )
        .select(
            dimension_key("station", "station_id"),
            "*",
            utc_day("observed_at").alias(EVENT_DAY),
        )
    )
    fact = lake.publish("gold", f"fact_{kind}_observation", fact_rows, EVENT_DAY)
    stations = build_station_dimension(
        fact.select("station_id", "observed_at", "reported.*")
    )
    return _validate_star(
        StarSchema(lake.publish("gold", f"dim_{kind}_station", stations), fact),
        "station_key",
    )


def publish_disaster_star(
    lake: Lake, updates: DataFrame, regions: DataFrame
) -> StarSchema:
    """Publish the disaster star schema. The dimension holds each event's latest attributes and peak alert level."""
    attributes = ("event_type", "country", "event_ts", "alert_level", "is_active")
    fact_rows = updates.select(
        dimension_key("disaster", "event_id"),
        "event_id",
        "updated_at",
        *attributes,
        "magnitude",
        "lat",
        "lon",
        "cell",
    )
    fact = lake.publish("gold", "fact_disaster_event", fact_rows)
    peak_sort_key = F.struct(
        (-level_rank("alert_level")).alias("mildness"), "updated_at", "alert_level"
    )
    events = fact.groupBy("disaster_key", "event_id").agg(
        F.max(F.struct("updated_at", *attributes, "lat", "lon")).alias("latest"),
        F.min(peak_sort_key).alias("peak"),
        F.count("*").alias("update_count"),
    )
    dimension = with_region_ids(events.select("*", "latest.*"), regions).select(
        *("disaster_key", "event_id", *attributes, "region_ids"),
        F.col("peak.alert_level").alias("peak_level"),
        F.col("peak.updated_at").alias("peak_reached_at"),
        "update_count",
        F.col("updated_at").alias("last_updated_at"),
    )
    return _validate_star(
        StarSchema(lake.publish("gold", "dim_disaster_event", dimension), fact),
        "disaster_key",
    )


def fire_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the region dimension and detection fact table; aggregate by region, satellite and confidence."""
    regions = read_input(spark, data_dir, "watch_region")
    star = publish_fire_star(
        Lake(spark, lake_dir), read_detections(spark, data_dir), regions
    )
    totals = star.fact.groupBy("region_key", "satellite", "confidence").agg(
        F.count("*").alias("fact_rows"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
        F.sum("frp").alias("frp_sum"),
        F.max("frp").alias("frp_max"),
    )
    enriched = totals.join(star.dimension, "region_key")
    return enriched.select(
        "region_id", "satellite", "confidence", "region_name", *totals.columns[3:]
    )


def vessel_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the vessel dimension and position fact table; return the dimension."""
    return publish_vessel_star(
        Lake(spark, lake_dir), read_clean(spark, data_dir, POSITIONS)
    ).dimension


def station_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the gauge and buoy dimensions and fact tables; return all observations joined to their stations."""
    lake = Lake(spark, lake_dir)
    readings = read_clean(spark, data_dir, READINGS)
    stars = run_concurrently(
        spark,
        *(
            partial(publish_station_star, lake, readings, kind)
            for kind in STATION_METRICS
        ),
    )
    return union_all(
        star.fact.drop("station_id").join(star.dimension, "station_key")
        for star in stars
    ).select(
        *("station_kind", "station_id", "observed_at"),
        *(metric for metrics in STATION_METRICS.values() for metric in metrics),
        *("station_name", "station_lat", "station_lon"),
    )


def disaster_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the disaster dimension and the fact table of updates; return the dimension."""
    updates = read_clean(spark, data_dir, UPDATES)
    regions = read_input(spark, data_dir, "watch_region")
    return publish_disaster_star(
        Lake(spark, lake_dir), updates, regions
    ).dimension.drop("disaster_key")


def _validate_star(star: StarSchema, key: str) -> StarSchema:
    validate_dimension_keys(star.fact, star.dimension, key)
    return star
