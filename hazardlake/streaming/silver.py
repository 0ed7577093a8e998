"""Merge live messages into the Silver tables as they arrive, including late corrections."""

from pyspark.sql import DataFrame, SparkSession

from hazardlake.operators.concurrency import run_concurrently
from hazardlake.plans.silver.feed_tables import merge_feed, merge_landed
from hazardlake.plans.silver.feeds import (
    POSITIONS,
    READINGS,
    Feed,
    message_rejection_rules,
)
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import cached
from hazardlake.sources.tables import WriterOffset
from hazardlake.streaming.landing import lineage_columns, quarantine_messages
from hazardlake.streaming.messages import (
    decode_feed,
    apply_rejection_rules,
    extract_valid_feed_rows,
)
from hazardlake.streaming.runner import MAX_BYTES_PER_BATCH, Consumer, consume_input


def silver_consumer(feed: Feed) -> Consumer:
    """Build a consumer that merges the feed's valid messages into Silver, however late, and quarantines the rest.

    Run the Bronze consumer alongside it: rebuilding Silver only preserves live messages that are in Bronze.
    """

    def merge_batch(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
        with cached(
            apply_rejection_rules(
                decode_feed(messages, feed), message_rejection_rules(feed)
            )
        ) as checked_messages:
            run_concurrently(
                lake.spark,
                lambda: merge_feed(
                    lake,
                    extract_valid_feed_rows(
                        checked_messages, feed, *lineage_columns(batch)
                    ),
                    feed,
                    batch,
                ),
                lambda: quarantine_messages(
                    lake, f"live_{feed.silver_name}", checked_messages, batch
                ),
            )

    return Consumer(f"silver_{feed.silver_name}", merge_batch)


def stream_vessel_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Seed Silver from the landed positions, then upsert live positions, including late corrections."""
    silver = _merge_feed_into_silver(
        Lake(spark, lake_dir), data_dir, POSITIONS, batch_bytes
    )
    return silver.select(
        "vessel_id", "observed_at", "lat", "lon", "speed_knots", "arrived_at"
    )


def stream_reading_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert live gauge and buoy messages into Silver, including late and revised readings."""
    silver = _merge_feed_into_silver(
        Lake(spark, lake_dir), data_dir, READINGS, batch_bytes
    )
    return silver.select(*READINGS.key, "value", "lat", "lon", "arrived_at")


def _merge_feed_into_silver(
    lake: Lake, data_dir: str, feed: Feed, batch_bytes: int
) -> DataFrame:
    merge_landed(lake, data_dir, feed)
    return consume_input(lake, data_dir, silver_consumer(feed), batch_bytes).read(
        "silver", feed.silver_name
    )
