"""The data-quality dashboard job: writes the detail tables to `audit`, plus an overview with one row per table."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import AS_OF
from hazardlake.functions.columns import is_true, union_all
from hazardlake.functions.times import DAY, hours_between, timestamp_literal
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.plans.ingestion.calls import is_successful
from hazardlake.plans.ingestion.object_keys import FIRE_SOURCE
from hazardlake.plans.quality.dashboard import (
    SLA_HOURS,
    compute_batch_quality,
    compute_freshness,
    get_valid_arrivals,
)
from hazardlake.plans.quality.integrity import feed_checks, fire_checks, run_suite
from hazardlake.plans.quality.loads import get_run_statuses, summarise_feed_status
from hazardlake.plans.quality.request_logs import compute_api_health, fire_api
from hazardlake.plans.silver.feed_tables import read_all_messages
from hazardlake.plans.silver.feeds import FEEDS
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake
from hazardlake.streaming.landing import BRONZE_CONSUMER
from hazardlake.streaming.messages import SOURCES, source_or_unknown
from hazardlake.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    consume_input,
    get_processed_messages_table,
)

SOURCE_TO_TABLE = {
    FIRE_SOURCE: "fire_bronze",
    **{source: feed.table_name for source, feed in SOURCES.items()},
}


def stream_batches(lake: Lake) -> DataFrame:
    """Count the messages that the Bronze consumer landed and quarantined per source and micro-batch.

    Unrecognised sources are reported as "unknown".
    """
    landed = (
        lake.read("bronze", source).select("_source_system", "_batch_id", F.lit(True))
        for source in SOURCES
    )
    quarantined = lake.read("quarantine", "bronze_messages").select(
        "source", "batch_id", F.lit(False)
    )
    messages = union_all(
        df.toDF("source", "batch_id", "is_sound") for df in (*landed, quarantined)
    )
    return messages.groupBy("source", "batch_id").agg(
        F.count_if("is_sound").alias("landed_count"),
        F.count_if(~F.col("is_sound")).alias("quarantined_count"),
    )


def get_stream_checkpoints(lake: Lake) -> DataFrame:
    """Return the latest arrival time per source among the messages that the Bronze consumer has processed."""
    processed = get_processed_messages_table(lake, BRONZE_CONSUMER).read()
    return processed.groupBy(source_or_unknown().alias("source")).agg(
        F.max("arrived_at").alias("checkpoint_at")
    )


def publish_details(
    lake: Lake, data_dir: str, as_of: datetime, sla_hours: Mapping[str, int]
) -> None:
    """Write the dashboard's detail tables, covering both landed and streamed rows."""
    read = partial(read_input, lake.spark, data_dir)
    bronze = read("fire_bronze")
    listing = read("raw_objects")
    runs = read("ingest_runs")
    feeds = {
        feed: read_all_messages(lake, read(feed.table_name), feed) for feed in FEEDS
    }
    calls = read("fire_responses").withColumn("api", fire_api())
    table_builders = {
        "run_statuses": lambda: get_run_statuses(runs, bronze).drop("outcomes"),
        "feed_statuses": lambda: summarise_feed_status(runs, bronze),
        "quality_summary": lambda: compute_batch_quality(bronze, listing, feeds),
        "stream_batches": lambda: stream_batches(lake),
        "stream_checkpoints": lambda: get_stream_checkpoints(lake),
        "freshness": lambda: compute_freshness(
            get_valid_arrivals(bronze, feeds), as_of, sla_hours
        ),
        "source_health": lambda: compute_api_health(calls),
        "fire_call_totals": lambda: calls.agg(
            F.avg((~is_successful()).cast("double")).alias("error_rate"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        ),
    }

    def publish(name: str) -> None:
        lake.publish("audit", name, table_builders[name]())

    suite = [
        *(feed_checks(messages, feed) for feed, messages in feeds.items()),
        fire_checks(bronze, listing),
    ]
    run_checks = partial(run_suite, lake, "input_test", suite)
    run_concurrently(
        lake.spark, run_checks, *(partial(publish, name) for name in table_builders)
    )


def build_overview(lake: Lake, as_of: datetime) -> DataFrame:
    """Summarise the published details into one row per table. Run and API metrics apply only to the fire table."""

    def aggregate_by_table(
        detail_table: str, table_name: Column, **metrics: Column
    ) -> DataFrame:
        grouped = lake.read("audit", detail_table).groupBy(
            table_name.alias("table_name")
        )
        return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))

    table_column = F.col("table_name")
    fire_table = F.lit(SOURCE_TO_TABLE[FIRE_SOURCE])
    source_table = F.create_map(
        *(F.lit(item) for pair in SOURCE_TO_TABLE.items() for item in pair)
    )[F.col("source")]
    age = hours_between(F.max("newest_event_time"), timestamp_literal(as_of))
    counts = {
        name: F.sum(name)
        for name in ("ingested_rows", "rejected_rows", "rejected_files")
    }
    failed_tests = F.sort_array(
        F.collect_list(F.when(F.col("status") == "fail", F.col("test_name")))
    )
    latest_status = F.max_by("status", F.struct("started_at", "batch_id"))
    last_success = F.max(F.when(F.col("status") == "success", F.col("finished_at")))
    unioned = union_all(
        [
            aggregate_by_table(
                "freshness",
                source_table,
                age_hours=age,
                is_fresh=is_true(age <= F.min("sla_hours")),
            ),
            aggregate_by_table("quality_summary", table_column, **counts),
            aggregate_by_table(
                "stream_batches",
                source_table,
                rejected_messages=F.sum("quarantined_count"),
            ),
            aggregate_by_table(
                "input_test_results", table_column, failed_tests=failed_tests
            ),
            aggregate_by_table(
                "stream_checkpoints", source_table, checkpoint_at=F.max("checkpoint_at")
            ),
            aggregate_by_table(
                "run_statuses",
                fire_table,
                latest_status=latest_status,
                last_success_at=last_success,
            ),
            lake.read("audit", "fire_call_totals").withColumn("table_name", fire_table),
        ]
    ).filter(F.isnotnull("table_name"))
    # Each metric comes from only one input of the union, so taking each column's max acts as a join on table_name.
    joined = unioned.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in unioned.columns[1:])
    )
    return joined.fillna(0, [*counts, "rejected_messages"]).select(
        *("table_name", "ingested_rows", "rejected_rows"),
        (F.col("rejected_files") + F.col("rejected_messages")).alias(
            "quarantined_count"
        ),
        *("failed_tests", "age_hours", "is_fresh", "checkpoint_at"),
        *("latest_status", "last_success_at", "error_rate", "mean_latency_ms"),
    )


def quality_dashboard(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime = AS_OF + DAY,
    sla_hours: Mapping[str, int] = SLA_HOURS,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Drain the stream, write all tables of the data-quality dashboard, and return its overview."""
    lake = consume_input(Lake(spark, lake_dir), data_dir, BRONZE_CONSUMER, batch_bytes)
    publish_details(lake, data_dir, as_of, {**SLA_HOURS, **sla_hours})
    return lake.publish("audit", "quality_overview", build_overview(lake, as_of))
