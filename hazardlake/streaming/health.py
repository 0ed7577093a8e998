"""Health metrics for the live sources: volume, delivery delay and outages.

Each micro-batch is aggregated by source and arrival window, and the partial aggregates are merged into the
stored metrics, so messages are counted no matter how late they are delivered.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.functions.times import (
    HOUR,
    to_micros,
    seconds_between,
    time_bucket,
    utc_day,
)
from hazardlake.operators.merge import upsert
from hazardlake.sources.lake import Lake
from hazardlake.sources.tables import WriterOffset
from hazardlake.streaming.messages import SOURCES, decode, source_or_unknown
from hazardlake.streaming.runner import MAX_BYTES_PER_BATCH, Consumer, consume_input

OUTAGE_THRESHOLD = timedelta(minutes=15)

# A metric's per-message expression and its aggregate function, which must also merge partial aggregates.
MetricSpec = tuple[Column, Callable[[str], Column]]

_WINDOW_KEY = ["source_system", "window_start"]


def track_freshness(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
    """Keep `audit/stream_freshness` current, the hour that is still running included."""
    is_valid = F.isnull("rejection_reason")
    delay = F.when(
        is_valid, F.greatest(seconds_between("event_time", "arrived_at"), F.lit(0.0))
    )
    metrics = {
        "rejected_count": ((~is_valid).cast("int"), F.sum),
        "newest_event_time": (F.when(is_valid, F.col("event_time")), F.max),
        "total_delay_s": (delay, F.sum),
        "max_delay_s": (delay, F.max),
    }
    _upsert_window_metrics(
        lake, "stream_freshness", decode(messages), HOUR, metrics, batch
    )


def track_heartbeats(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
    """Upsert each source's first and last arrival time per 15-minute window into `audit/stream_heartbeats`.

    An outage is always longer than one window, so these rows are enough to detect all outages. A session
    window would instead send all messages from the busiest source to a single task.
    """
    metrics = {
        "first_at": (F.col("arrived_at"), F.min),
        "last_at": (F.col("arrived_at"), F.max),
    }
    known_source_messages = messages.filter(F.col("source_system").isin(*SOURCES))
    _upsert_window_metrics(
        lake,
        "stream_heartbeats",
        known_source_messages,
        OUTAGE_THRESHOLD,
        metrics,
        batch,
    )


FRESHNESS_CONSUMER = Consumer("freshness", track_freshness)
HEARTBEAT_CONSUMER = Consumer("heartbeats", track_heartbeats)


def detect_outages(heartbeats: DataFrame) -> DataFrame:
    """Return the gaps between a source's consecutive heartbeats that exceed `OUTAGE_THRESHOLD`."""
    silent_from = F.lag("last_at").over(
        Window.partitionBy("source_system").orderBy("window_start")
    )
    return (
        heartbeats.select(
            "source_system",
            silent_from.alias("silent_from"),
            F.col("first_at").alias("resumed_at"),
        )
        .withColumn("silence_s", seconds_between("silent_from", "resumed_at"))
        .filter(F.col("silence_s") > OUTAGE_THRESHOLD.total_seconds())
    )


def stream_freshness(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Track hourly message volume, rejections and delivery delay for each live source."""
    hourly = consume_input(
        Lake(spark, lake_dir), data_dir, FRESHNESS_CONSUMER, batch_bytes
    ).read("audit", "stream_freshness")
    mean_delay = F.try_divide(
        "total_delay_s", F.col("message_count") - F.col("rejected_count")
    ).alias("mean_delay_s")
    return hourly.select(
        *_WINDOW_KEY,
        "message_count",
        "rejected_count",
        "newest_event_time",
        mean_delay,
        "max_delay_s",
    )


def stream_outages(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Detect outages during which a live source delivered no messages."""
    lake = consume_input(
        Lake(spark, lake_dir), data_dir, HEARTBEAT_CONSUMER, batch_bytes
    )
    return detect_outages(lake.read("audit", "stream_heartbeats"))


def _upsert_window_metrics(
    lake: Lake,
    table_name: str,
    messages: DataFrame,
    window_size: timedelta,
    metrics: Mapping[str, MetricSpec],
    batch: WriterOffset,
) -> None:
    metrics = {"message_count": (F.lit(1), F.sum), **metrics}
    message_metrics = messages.select(
        source_or_unknown().alias("source_system"),
        F.timestamp_micros(
            time_bucket("arrived_at", window_size) * to_micros(window_size)
        ).alias("window_start"),
        utc_day("arrived_at").alias("day"),
        *(expr.alias(name) for name, (expr, _) in metrics.items()),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WINDOW_KEY, "day").agg(
            *(agg_fn(name).alias(name) for name, (_, agg_fn) in metrics.items())
        )

    upsert(
        lake.table("audit", table_name, "day"),
        aggregate(message_metrics),
        _WINDOW_KEY,
        aggregate,
        batch,
    )
