"""The tables behind the data-quality dashboard: volumes, rejections, freshness and delays."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import AS_OF
from hazardlake.functions.columns import any_of, is_true, union_all
from hazardlake.functions.text import number
from hazardlake.functions.times import (
    DAY,
    hours_between,
    timestamp_literal,
    seconds_between,
    utc_day,
)
from hazardlake.plans.ingestion.object_keys import FIRE_SOURCE, quarantined_fire_batch
from hazardlake.plans.silver.feeds import (
    FEEDS,
    READINGS,
    Feed,
    message_rejection_rules,
    normalise_messages,
    get_valid_messages,
)
from hazardlake.plans.silver.fires import (
    detection_rejection_rules,
    get_valid_detections,
    with_location_and_time,
)
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake

# Freshness SLA: the maximum age of each source's latest observation.
SLA_HOURS = {
    FIRE_SOURCE: 72,
    "vessel_positions": 1,
    "earthquakes": 6,
    "water_gauges": 6,
    "ocean_buoys": 6,
    "disaster_alerts": 24,
}

_DELAY_QUANTILES = {"delay_p50_s": 0.5, "delay_p95_s": 0.95, "delay_p99_s": 0.99}

LandedFeeds = Mapping[Feed, DataFrame]


def read_landed_feeds(spark: SparkSession, data_dir: str) -> LandedFeeds:
    return {feed: read_input(spark, data_dir, feed.table_name) for feed in FEEDS}


def compute_batch_quality(
    bronze: DataFrame, listing: DataFrame, feeds: LandedFeeds
) -> DataFrame:
    """Count ingested, rejected and incomplete rows and rejected files per table and batch.

    Live feeds use the arrival date as the batch. File counts and row counts are kept separate.
    """

    def summarise_batches(
        df: DataFrame,
        name: str,
        batch: Column,
        rules: Mapping[str, Column],
        time_column: str,
        measure: Column,
    ):
        is_valid = ~any_of(rules.values())
        counts = df.groupBy(batch.alias("batch")).agg(
            F.count("*").alias("ingested_rows"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.count_if(is_valid & measure.isNull()).alias("incomplete_rows"),
            F.max(F.when(is_valid, F.col(time_column))).alias("newest_event_time"),
        )
        return counts.withColumns(
            {"table_name": F.lit(name), "batch": F.col("batch").cast("string")}
        )

    detections = with_location_and_time(bronze)
    summaries = [
        summarise_batches(
            detections,
            "fire_bronze",
            F.col("_batch_id"),
            detection_rejection_rules(),
            "detected_at",
            number("frp"),
        )
    ]
    for feed, messages in feeds.items():
        df, day = normalise_messages(messages, feed).withColumns(
            feed.derived()
        ), utc_day("arrived_at")
        summaries.append(
            summarise_batches(
                df,
                feed.table_name,
                day,
                message_rejection_rules(feed),
                feed.time_column,
                F.col(feed.measure),
            )
        )
    rejected_file_counts = (
        listing.select(
            F.lit("fire_bronze").alias("table_name"),
            quarantined_fire_batch().alias("batch"),
        )
        .dropna()
        .groupBy("table_name", "batch")
        .agg(F.count("*").alias("rejected_files"))
    )
    return (
        union_all(summaries)
        .join(rejected_file_counts, ["table_name", "batch"], "full")
        .fillna(0)
    )


def get_valid_arrivals(bronze: DataFrame, feeds: LandedFeeds) -> DataFrame:
    """Return each valid row's `source`, `arrived_at`, `event_time` and, if monitored per entity, `entity_id`."""
    arrival_dfs = [
        get_valid_detections(bronze).select(
            F.lit(FIRE_SOURCE), "data_id", "_ingested_at", "detected_at"
        )
    ]
    for feed, messages in feeds.items():
        source = F.lit(feed.sources[0])
        entity_id = F.lit(None).cast("string")
        if feed is READINGS:
            gauges, buoys = feed.sources
            source = F.when(F.col("station_kind") == "gauge", gauges).otherwise(buoys)
            entity_id = F.col("station_id")
        arrival_dfs.append(
            get_valid_messages(messages, feed).select(
                source, entity_id, "arrived_at", feed.time_column
            )
        )
    return union_all(
        df.toDF("source", "entity_id", "arrived_at", "event_time") for df in arrival_dfs
    )


def compute_freshness(
    arrivals: DataFrame, as_of: datetime, sla_hours: Mapping[str, int] = SLA_HOURS
) -> DataFrame:
    """Check the latest event's age against the SLA per source and per entity. A source with no events is stale."""
    now = timestamp_literal(as_of)
    expected = arrivals.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(sla_hours))).alias("source")
    )
    latest_events = (
        union_all([arrivals.filter(F.col("event_time") <= now), expected])
        .groupingSets([["source"], ["source", "entity_id"]], "source", "entity_id")
        .agg(
            F.max("event_time").alias("newest_event_time"),
            (F.grouping("entity_id") == 1).alias("is_source"),
        )
        .filter(F.col("is_source") | F.isnotnull("entity_id"))
    )
    max_age = F.create_map(
        *(F.lit(item) for pair in sla_hours.items() for item in pair)
    )[F.col("source")]
    age = hours_between("newest_event_time", now)
    return latest_events.select(
        "source",
        F.when(F.col("is_source"), "source").otherwise("entity").alias("scope"),
        "entity_id",
        max_age.alias("sla_hours"),
        "newest_event_time",
        age.alias("age_hours"),
        is_true(age <= max_age).alias("is_fresh"),
    )


def compute_delivery_delays(feeds: LandedFeeds, accuracy: int = 2500) -> DataFrame:
    """Estimate delivery delay quantiles of valid messages per feed and day, with rank error at most 1/`accuracy`."""
    delays = union_all(
        get_valid_messages(messages, feed).select(
            F.lit(feed.table_name).alias("table_name"),
            utc_day("arrived_at").alias("arrival_date"),
            seconds_between(feed.time_column, "arrived_at").alias("delay_s"),
        )
        for feed, messages in feeds.items()
    )
    quantiles = F.percentile_approx(
        "delay_s", list(_DELAY_QUANTILES.values()), accuracy
    )
    return delays.groupBy("table_name", "arrival_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("delay_s") > DAY.total_seconds()).alias("over_24h"),
        *(quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)),
    )


def quality_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish counts of ingested, rejected and incomplete rows and rejected files per table and batch."""
    bronze = read_input(spark, data_dir, "fire_bronze")
    listing = read_input(spark, data_dir, "raw_objects")
    summary = compute_batch_quality(bronze, listing, read_landed_feeds(spark, data_dir))
    return Lake(spark, lake_dir).publish("audit", "quality_summary", summary)


def freshness_sla(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each source, fire feed and station meets its freshness SLA."""
    arrivals = get_valid_arrivals(
        read_input(spark, data_dir, "fire_bronze"), read_landed_feeds(spark, data_dir)
    )
    return compute_freshness(
        arrivals.filter(F.col("arrived_at") <= timestamp_literal(as_of)), as_of
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each live feed's delivery delay, to help set freshness SLAs and late-data thresholds."""
    return compute_delivery_delays(read_landed_feeds(spark, data_dir))
