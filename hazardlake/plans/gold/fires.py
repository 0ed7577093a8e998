"""Fire analytics: regional activity trends, hotspots, fire complexes and fire power quantiles."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.defaults import AS_OF
from hazardlake.functions.columns import count_distinct_among
from hazardlake.functions.times import timestamp_literal, utc_day, utc_midnight
from hazardlake.operators.clustering import with_clusters
from hazardlake.operators.dedup import top_n_per_key
from hazardlake.operators.proximity import SearchRadius
from hazardlake.operators.regions import join_regions
from hazardlake.plans.silver.fires import SATELLITES, read_detections
from hazardlake.sources.inputs import read_input

ACTIVE_PERIOD = timedelta(hours=72)
FIRE_CLUSTER_PROXIMITY = SearchRadius(radius_km=2, window=timedelta(hours=48))
UNASSIGNED = "unassigned"

_POWER_QUANTILES = {"frp_p50": 0.5, "frp_p90": 0.9, "frp_p99": 0.99}


def aggregate_activity_by_region(
    detections: DataFrame,
    regions: DataFrame,
    as_of: datetime,
    active_period: timedelta = ACTIVE_PERIOD,
) -> DataFrame:
    """Aggregate detections and fire power by region and day, with the change from the previous calendar day."""
    daily = (
        join_regions(detections, regions, "left")
        .groupBy("region_id", utc_day("detected_at").alias("activity_date"))
        .agg(
            F.count("*").alias("detections"),
            F.count_if(F.col("confidence") == "h").alias("high_confidence"),
            count_distinct_among("satellite", SATELLITES).alias("satellite_count"),
            F.sum("frp").alias("frp_sum"),
            F.avg("frp").alias("frp_mean"),
        )
    )
    day = F.col("activity_date")
    previous_day_window = (
        Window.partitionBy("region_id").orderBy(F.unix_date(day)).rangeBetween(-1, -1)
    )
    change = F.col("detections") - F.coalesce(
        F.sum("detections").over(previous_day_window), F.lit(0)
    )
    is_active = (day >= utc_day(timestamp_literal(as_of - active_period))) & (
        utc_midnight(day) < timestamp_literal(as_of)
    )
    return daily.join(
        regions.select("region_id", "region_name"), "region_id", "left"
    ).select(
        "region_id",
        day,
        F.when(F.isnull("region_id"), UNASSIGNED)
        .otherwise(F.col("region_name"))
        .alias("region_name"),
        *daily.columns[2:],
        change.alias("change_from_previous_day"),
        is_active.alias("is_active"),
    )


def find_hotspots(
    detections: DataFrame,
    regions: DataFrame,
    as_of: datetime,
    top: int,
    active_period: timedelta = ACTIVE_PERIOD,
) -> DataFrame:
    """Return each region's `top` grid cells ranked by active detections, with their earlier detection counts."""
    is_active = F.col("detected_at") >= timestamp_literal(as_of - active_period)
    cells = (
        join_regions(
            detections.filter(F.col("detected_at") < timestamp_literal(as_of)), regions
        )
        .groupBy("region_id", "cell")
        .agg(
            F.count_if(is_active).alias("detections"),
            F.sum(F.when(is_active, F.col("frp"))).alias("frp_sum"),
            F.max("detected_at").alias("last_detected_at"),
            F.count_if(~is_active).alias("earlier_detections"),
        )
        .filter(F.col("detections") > 0)
    )
    ranked = top_n_per_key(
        cells, ["region_id"], [F.desc("detections"), "cell"], top, "hotspot_rank"
    )
    return ranked.select("region_id", "hotspot_rank", *cells.columns[1:])


def cluster_fire_complexes(
    detections: DataFrame,
    as_of: datetime,
    reach: SearchRadius = FIRE_CLUSTER_PROXIMITY,
    active_period: timedelta = ACTIVE_PERIOD,
) -> DataFrame:
    """Return one row per cluster of connected detections, identified by its earliest detection."""
    points = detections.select(
        "lat", "lon", F.col("detected_at").alias("at"), "data_id", "satellite", "frp"
    )
    first_detection = F.min(
        F.struct(F.col("at").alias("detected_at"), "lat", "lon", "data_id")
    )
    return (
        with_clusters(points, reach)
        .groupBy("cluster")
        .agg(
            *(
                first_detection[name].alias(f"first_{name}")
                for name in ("detected_at", "lat", "lon", "data_id")
            ),
            F.count("*").alias("detections"),
            count_distinct_among("satellite", SATELLITES).alias("satellite_count"),
            F.sum("frp").alias("frp_sum"),
            F.max("at").alias("last_detected_at"),
        )
        .withColumn(
            "is_active",
            F.col("last_detected_at") >= timestamp_literal(as_of - active_period),
        )
        .drop("cluster")
    )


def compute_power_quantiles(
    detections: DataFrame, regions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate fire power quantiles per region and satellite, with a relative rank error of at most 1/`accuracy`."""
    quantiles = F.percentile_approx("frp", list(_POWER_QUANTILES.values()), accuracy)
    return (
        join_regions(detections.filter(F.isnotnull("frp")), regions, "left")
        .groupBy("region_id", "satellite")
        .agg(
            F.count("*").alias("detections"),
            F.max("frp").alias("frp_max"),
            *(quantiles[i].alias(name) for i, name in enumerate(_POWER_QUANTILES)),
        )
    )


def fire_activity(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report fire activity and its day-over-day change by region and day."""
    return aggregate_activity_by_region(
        read_detections(spark, data_dir),
        read_input(spark, data_dir, "watch_region"),
        as_of,
    )


def active_fire_hotspots(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, top: int = 5
) -> DataFrame:
    """Rank the grid cells with the most active fire detections in each watched region."""
    return find_hotspots(
        read_detections(spark, data_dir),
        read_input(spark, data_dir, "watch_region"),
        as_of,
        top,
    )


def fire_complexes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    reach: SearchRadius = FIRE_CLUSTER_PROXIMITY,
) -> DataFrame:
    """Cluster detections from all satellites into fire complexes, to count fires rather than individual detections."""
    return cluster_fire_complexes(read_detections(spark, data_dir), as_of, reach)


def approx_fire_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of fire power per watched region and satellite."""
    return compute_power_quantiles(
        read_detections(spark, data_dir), read_input(spark, data_dir, "watch_region")
    )
