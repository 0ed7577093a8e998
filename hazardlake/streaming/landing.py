"""Ingest the stream into one Bronze table per source and quarantine messages that cannot be decoded."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all
from hazardlake.functions.text import trim_to_null
from hazardlake.functions.times import utc_day
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import cached
from hazardlake.sources.tables import WriterOffset
from hazardlake.streaming.messages import (
    SOURCES,
    decode,
    source_or_unknown,
    extract_valid_feed_rows,
)
from hazardlake.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    SOURCE_FILE_COLUMN,
    Consumer,
    consume_input,
)

_REJECTION_COLUMNS = (
    "message_id",
    "source_system",
    "arrived_at",
    "payload",
    "rejection_reason",
)


def lineage_columns(batch: WriterOffset) -> list[Column]:
    """Return the lineage columns for a decoded message: batch ID, source system and source file."""
    return [
        F.lit(str(batch)).alias("_batch_id"),
        F.col("source_system").alias("_source_system"),
        F.col(SOURCE_FILE_COLUMN),
    ]


def quarantine_messages(
    lake: Lake, table_name: str, decoded: DataFrame, batch: WriterOffset
) -> None:
    """Append messages that have a `rejection_reason` to a quarantine table partitioned by source."""
    rejected = decoded.filter(F.isnotnull("rejection_reason")).select(
        *_REJECTION_COLUMNS,
        F.lit(str(batch)).alias("batch_id"),
        F.col(SOURCE_FILE_COLUMN).alias("source_file"),
        F.current_timestamp().alias("rejection_timestamp"),
        source_or_unknown().alias("source"),
    )
    lake.table("quarantine", table_name, partition_by="source").append(rejected, batch)


def land_messages(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
    """Append valid messages to `bronze/<source>` with lineage, and the rest to `quarantine/bronze_messages`."""
    audit_cols = F.current_timestamp().alias("_ingested_at"), utc_day(
        "arrived_at"
    ).alias("_batch_date")

    def append_to_bronze(decoded: DataFrame, source: str) -> None:
        valid_rows = extract_valid_feed_rows(
            decoded.filter(F.col("source_system") == source),
            SOURCES[source],
            *lineage_columns(batch),
            *audit_cols,
        )
        lake.table("bronze", source, partition_by="_batch_date").append(
            valid_rows, batch, rebalance=False
        )

    with cached(decode(messages)) as decoded:
        run_concurrently(
            lake.spark,
            *(partial(append_to_bronze, decoded, source) for source in SOURCES),
            partial(quarantine_messages, lake, "bronze_messages", decoded, batch),
        )


def divert_messages(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
    """Append invalid messages to `quarantine/stream_messages` without writing valid ones to Bronze."""
    quarantine_messages(lake, "stream_messages", decode(messages), batch)


BRONZE_CONSUMER = Consumer("bronze", land_messages)
QUARANTINE_CONSUMER = Consumer("quarantine", divert_messages)


def stream_to_bronze(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    restart_once: bool = True,
) -> DataFrame:
    """Split the message stream into one Bronze table per source and return their union in a common schema."""
    lake = consume_input(
        Lake(spark, lake_dir), data_dir, BRONZE_CONSUMER, batch_bytes, restart_once
    )
    return union_all(
        lake.read("bronze", source).select(
            "message_id",
            F.col("_source_system").alias("source_system"),
            "arrived_at",
            F.upper(trim_to_null(feed.id_column)).alias("entity_id"),
            F.col(feed.time_column).alias("event_time"),
            *("lat", "lon", "_batch_date"),
        )
        for source, feed in SOURCES.items()
    )


def stream_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Quarantine structurally invalid stream messages along with their rejection reasons."""
    lake = consume_input(
        Lake(spark, lake_dir), data_dir, QUARANTINE_CONSUMER, batch_bytes
    )
    return lake.read("quarantine", "stream_messages").select(*_REJECTION_COLUMNS)
