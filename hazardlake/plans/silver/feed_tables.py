"""Silver and quarantine tables for the live feeds, built by full rebuild or incremental merge.

A message is either *landed* in the feed's input table or *streamed* into the lake. Only streamed messages have a
`_batch_id`, and they win ties during deduplication. `_was_landed` flags keys with at least one valid landed message.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all
from hazardlake.functions.times import DAY, EVENT_DAY, HOUR, time_bucket
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.dedup import least_per_key
from hazardlake.operators.merge import (
    KEY_BUCKET,
    estimate_shard_count,
    key_bucket,
    rebuild_table,
    revise,
    upsert,
    keys_with_shard,
)
from hazardlake.plans.silver.feeds import (
    ARRIVAL_ORDER,
    FEEDS,
    POSITIONS,
    QUAKES,
    READINGS,
    UPDATES,
    Feed,
    get_rejected_messages,
    get_valid_messages,
    with_lineage,
)
from hazardlake.sources.arrivals import InputFiles
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.tables import WriterOffset, Table

# Silver tables built from more messages than this are partitioned by hour, so corrections rewrite less data.
MOST_MESSAGES_BY_DAY = 200_000_000
EVENT_HOUR = "event_hour"

_REPORT_KEY = ("event_id", *ARRIVAL_ORDER)
_REJECTION_KEY = ("message_id", "is_streamed")


def read_all_messages(lake: Lake, landed: DataFrame, feed: Feed) -> DataFrame:
    """Union the landed messages with the streamed messages in Bronze, including lineage columns."""
    return union_all(
        with_lineage(rows, feed)
        for rows in (landed, *map(Table.read, _bronze_tables(lake, feed)))
    )


def publish_feed(lake: Lake, landed: DataFrame, feed: Feed) -> DataFrame:
    """Rebuild a feed's Silver and quarantine tables from `read_all_messages`; return the Silver table."""
    messages = read_all_messages(lake, landed, feed)
    table = lake.table(
        "silver", feed.silver_name, _choose_partition_column(messages, feed)
    )
    rows = _to_silver_rows(messages, feed)

    def publish_silver() -> None:
        if feed is QUAKES:
            table.replace(
                _build_quake_catalogue(
                    _quake_reports_table(lake)
                    .replace(_newest(rows, _REPORT_KEY))
                    .read()
                )
            )
        else:
            rebuild_table(
                table,
                rows,
                feed.key,
                partial(_newest, keys=feed.key),
                shares=_shares(table, messages, feed),
            )

    rejected = _deduplicate_rejections(get_rejected_messages(messages, feed))
    run_concurrently(
        lake.spark,
        publish_silver,
        partial(lake.publish, "quarantine", feed.silver_name, rejected),
    )
    return table.read()


def merge_feed(
    lake: Lake, messages: DataFrame, feed: Feed, mark: WriterOffset | None = None
) -> None:
    """Upsert messages into a feed's Silver table, handling late and duplicate deliveries."""
    table, rows = lake.table("silver", feed.silver_name), _to_silver_rows(
        messages, feed
    )
    table = (
        table.as_stored()
        if table.exists()
        else lake.table(
            "silver", feed.silver_name, _choose_partition_column(messages, feed)
        )
    )
    if feed is not QUAKES:
        upsert(
            table,
            rows,
            feed.key,
            partial(_newest, keys=feed.key),
            mark,
            partial(_shares, table, messages, feed),
        )
        return

    # The catalogue counts distinct reports per event, so store the reports too and derive the catalogue from them.
    reports_table = _quake_reports_table(lake)
    upsert(reports_table, rows, _REPORT_KEY, partial(_newest, keys=_REPORT_KEY))
    if table.exists():
        changed_keys = rows.select("event_id", KEY_BUCKET).distinct()
        existing, reports = (
            t.locate(near=changed_keys).join(changed_keys, "event_id", "semi")
            for t in (table, reports_table)
        )
        revise(
            table,
            existing,
            _build_quake_catalogue(reports.select(rows.columns)),
            feed.key,
            mark,
        )
    else:
        table.replace(_build_quake_catalogue(reports_table.read()), mark)


def merge_landed(lake: Lake, data_dir: str, feed: Feed) -> None:
    """Incrementally merge the feed's input table into Silver and quarantine, skipping processed files."""
    files = InputFiles(lake, f"landed_{feed.silver_name}", data_dir, feed.table_name)
    if not lake.table("silver", feed.silver_name).exists():
        messages = read_input(lake.spark, data_dir, feed.table_name)
    elif paths := files.new_paths():
        messages = lake.spark.read.schema(feed.schema).parquet(*paths)
    else:
        return
    run_concurrently(
        lake.spark,
        *(
            partial(merge_fn, lake, messages, feed)
            for merge_fn in (merge_feed, _merge_rejections)
        ),
    )
    files.note()


def merge_streamed(lake: Lake, feed: Feed) -> None:
    """Incrementally merge the feed's Bronze tables into Silver and quarantine, skipping processed batches."""

    def merge_new_batches(
        layer: str, merge_fn: Callable[[Lake, DataFrame, Feed, WriterOffset], None]
    ) -> None:
        table = lake.table(layer, feed.silver_name)
        for bronze in _bronze_tables(lake, feed):
            messages, offset = bronze.news_for(table)
            if not table.has(offset):
                merge_fn(lake, messages, feed, offset)

    run_concurrently(
        lake.spark,
        partial(merge_new_batches, "silver", merge_feed),
        partial(merge_new_batches, "quarantine", _merge_rejections),
    )


def silver_earthquakes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage earthquakes, keeping the latest valid revision of each event."""
    return _stage(spark, data_dir, lake_dir, QUAKES).select(
        *("event_id", "event_ts", "lat", "lon", "magnitude", "depth_km", "cell"),
        *("message_id", "report_count", "first_arrived_at"),
    )


def silver_vessel_positions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage vessel positions, keeping one row per vessel and timestamp and quarantining invalid reports."""
    return _stage(spark, data_dir, lake_dir, POSITIONS).select(
        "vessel_id",
        "observed_at",
        "vessel_name",
        "lat",
        "lon",
        "speed_knots",
        "cell",
        "message_id",
    )


def silver_station_readings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage gauge and buoy readings, deduplicating overlapping polls and converting sentinel values to null."""
    return _stage(spark, data_dir, lake_dir, READINGS).select(
        *READINGS.key, "station_kind", "value", "lat", "lon", "cell", "message_id"
    )


def silver_disaster_updates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage disaster alerts, deduplicating updates returned by multiple polls."""
    return _stage(spark, data_dir, lake_dir, UPDATES).select(
        *(
            "event_id",
            "updated_at",
            "event_type",
            "alert_level",
            "event_ts",
            "lat",
            "lon",
            "cell",
        ),
        *("country", "magnitude", "is_active", "summary", "message_id"),
    )


def feed_semantic_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write invalid messages from all live feeds to one quarantine table, listing every failed rule."""
    landed = {feed: read_input(spark, data_dir, feed.table_name) for feed in FEEDS}
    rejected = union_all(
        _deduplicate_rejections(get_rejected_messages(messages, feed))
        for feed, messages in landed.items()
    )
    quarantined = Lake(spark, lake_dir).publish("quarantine", "live_feeds", rejected)
    return quarantined.select(
        "table_name", "message_id", "arrived_at", "entity_id", "rejection_reason"
    )


def _stage(
    spark: SparkSession, data_dir: str, lake_dir: str | None, feed: Feed
) -> DataFrame:
    return publish_feed(
        Lake(spark, lake_dir), read_input(spark, data_dir, feed.table_name), feed
    )


def _bronze_tables(lake: Lake, feed: Feed) -> list[Table]:
    return [
        table
        for source in feed.sources
        if (table := lake.table("bronze", source)).exists()
    ]


def _quake_reports_table(lake: Lake) -> Table:
    return lake.table("silver", "earthquake_reports", KEY_BUCKET)


def _choose_partition_column(messages: DataFrame, feed: Feed) -> str:
    """Choose a new Silver table's partition column. Use time only if it is in the key, so keys never change partition."""
    if feed.time_column not in feed.key:
        return KEY_BUCKET
    return EVENT_HOUR if messages.count() > MOST_MESSAGES_BY_DAY else EVENT_DAY


def _shares(table: Table, messages: DataFrame, feed: Feed) -> int | None:
    interval = HOUR if table.partition_by == EVENT_HOUR else DAY
    return estimate_shard_count(
        messages, time_bucket(feed.time_column, interval), feed.time_column
    )


def _to_silver_rows(messages: DataFrame, feed: Feed) -> DataFrame:
    key_includes_time = feed.time_column in feed.key
    partition_column = (
        time_bucket(feed.time_column, HOUR).alias(EVENT_HOUR)
        if key_includes_time
        else key_bucket(feed.id_column)
    )
    valid = get_valid_messages(with_lineage(messages, feed).drop("_source_file"), feed)
    return valid.select(
        "*", partition_column, F.isnull("_batch_id").alias("_was_landed")
    )


def _newest(rows: DataFrame, keys: Sequence[str], **figures: Column) -> DataFrame:
    """Return the latest row per key, plus any additional aggregates given in `figures`."""
    keys = keys_with_shard(rows, keys)
    order_columns = [name for name in (*ARRIVAL_ORDER, "_batch_id") if name not in keys]
    value_columns = [
        name
        for name in rows.columns
        if name not in (*keys, *order_columns, "_was_landed")
    ]
    aggregates = {
        "_newest": F.max(F.struct(*order_columns, *value_columns)),
        "_was_landed": F.max("_was_landed"),
        **figures,
    }
    aggregated = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return aggregated.select("*", "_newest.*").select(*rows.columns, *figures)


def _build_quake_catalogue(reports: DataFrame) -> DataFrame:
    report_count = F.count_distinct("message_id")
    return _newest(
        reports,
        QUAKES.key,
        report_count=report_count,
        first_arrived_at=F.min("arrived_at"),
    )


def _deduplicate_rejections(rejected: DataFrame) -> DataFrame:
    return least_per_key(
        rejected, _REJECTION_KEY, ["batch_id", "rejection_timestamp", "source_file"]
    )


def _merge_rejections(
    lake: Lake, messages: DataFrame, feed: Feed, mark: WriterOffset | None = None
) -> None:
    table = lake.table("quarantine", feed.silver_name)
    upsert(
        table,
        get_rejected_messages(messages, feed),
        _REJECTION_KEY,
        _deduplicate_rejections,
        mark,
    )
