"""Incremental daily run on an existing lakehouse, with a report of inserted, updated and rejected rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.functions.columns import union_all
from hazardlake.functions.text import number
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.lookups import broadcast_if_small
from hazardlake.plans.daily import (
    adopt_inputs,
    merge_bronze_to_silver,
    refresh_configuration,
    refresh_gold,
)
from hazardlake.plans.ingestion import landing
from hazardlake.plans.ingestion.fire_runs import (
    AlertCallback,
    ingest_fires,
    log_alarm,
    read_fire_inputs,
)
from hazardlake.plans.ingestion.object_keys import FIRE_SOURCE
from hazardlake.plans.silver.feeds import FEEDS, Feed, common_columns
from hazardlake.plans.silver.fires import with_location_and_time
from hazardlake.sources.lake import Lake
from hazardlake.streaming.landing import BRONZE_CONSUMER
from hazardlake.streaming.runner import MAX_BYTES_PER_BATCH, consume_input

REPORT_COLUMNS = (
    *("outcome", "source_system", "batch_id", "message_id"),
    *("entity_id", "metric", "event_time", "lat", "lon", "measure"),
)


def get_feed_changes(lake: Lake, feed: Feed) -> DataFrame:
    """Return a feed's Silver and quarantine rows that were ingested from the stream."""
    merged = lake.read("silver", feed.silver_name).filter(F.isnotnull("_batch_id"))
    rejected = lake.read("quarantine", feed.silver_name).filter("is_streamed")
    return union_all(
        [
            merged.select(
                _merge_outcome(F.col("_was_landed")),
                *_lineage_columns(),
                "message_id",
                *common_columns(feed),
            ),
            rejected.withColumn("outcome", F.lit("rejected")).select(*REPORT_COLUMNS),
        ]
    )


def get_fire_changes(lake: Lake) -> DataFrame:
    """Return the Silver and quarantine rows from fire files ingested directly by this lake."""
    files = broadcast_if_small(
        landing.read_stored_data_files(lake, FIRE_SOURCE).select("object_key")
    )

    def read_ingested(layer: str) -> DataFrame:
        return lake.read(layer, "fires").join(
            files.toDF("_source_file"), "_source_file", "semi"
        )

    def to_report_rows(df: DataFrame, outcome: Column, frp: Column) -> DataFrame:
        detection_columns = (
            F.col("data_id").alias("entity_id"),
            F.col("detected_at").alias("event_time"),
            "lat",
            "lon",
        )
        return df.select(
            outcome, *_lineage_columns(), *detection_columns, frp.alias("measure")
        )

    merged = read_ingested("silver").join(
        files, F.col("_first_load._source_file") == F.col("object_key"), "left"
    )
    rejected = with_location_and_time(read_ingested("quarantine"))
    return to_report_rows(
        merged, _merge_outcome(F.isnull("object_key")), F.col("frp")
    ).union(to_report_rows(rejected, F.lit("rejected"), number("frp")))


def incremental_lakehouse_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY,
    alarm: AlertCallback = log_alarm,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Merge the open fire runs and the stream into Silver, refresh Gold, and report changed and rejected rows.

    If the lake has no marts, the previous day's are first bootstrapped from the landed tables alone. The report
    covers all data beyond those tables. A rerun changes no Silver or quarantine table and returns the same report.
    """
    lake = Lake(spark, lake_dir)
    configuration, _ = run_concurrently(
        spark,
        partial(refresh_configuration, lake, data_dir, sync=True),
        partial(adopt_inputs, lake, data_dir),
    )
    if not lake.table("audit", "mart_test_results").exists():
        merge_bronze_to_silver(lake)
        refresh_gold(lake, *configuration)
    run_concurrently(
        spark,
        lambda: ingest_fires(lake, *read_fire_inputs(spark, data_dir), secret, alarm),
        lambda: consume_input(lake, data_dir, BRONZE_CONSUMER, batch_bytes),
    )
    merge_bronze_to_silver(lake)
    refresh_gold(lake, *configuration)
    return union_all(
        [*(get_feed_changes(lake, feed) for feed in FEEDS), get_fire_changes(lake)]
    ).select(*REPORT_COLUMNS)


def _merge_outcome(is_update: Column) -> Column:
    return F.when(is_update, "updated").otherwise("inserted").alias("outcome")


def _lineage_columns() -> list[Column]:
    return [
        F.col("_source_system").alias("source_system"),
        F.col("_batch_id").alias("batch_id"),
    ]
