"""Deduplication and alert evaluation for live gauge and buoy readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazardlake.functions.times import EVENT_DAY
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.dedup import least_per_key
from hazardlake.operators.merge import upsert
from hazardlake.operators.rules import evaluate_rules
from hazardlake.plans.gold.stations import read_rules_and_regions
from hazardlake.plans.silver.feeds import (
    ARRIVAL_ORDER,
    READINGS,
    message_rejection_rules,
    get_valid_messages,
)
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import cached
from hazardlake.sources.tables import WriterOffset
from hazardlake.streaming.landing import quarantine_messages
from hazardlake.streaming.messages import (
    decode_feed,
    is_late,
    apply_rejection_rules,
    extract_valid_feed_rows,
    get_on_time_rows,
)
from hazardlake.streaming.runner import MAX_BYTES_PER_BATCH, Consumer, consume_input


def pass_readings_once(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
    """Append each timely reading once to `silver/live_readings`; the other messages go to `quarantine/live_readings`.

    A repeat writes nothing. A stored reading gives way only to a message that arrived before it and was held up.
    """
    rejection_rules = {**message_rejection_rules(READINGS), "late": is_late(READINGS)}
    keep_earliest = partial(least_per_key, keys=READINGS.key, order=ARRIVAL_ORDER)
    with cached(
        apply_rejection_rules(decode_feed(messages, READINGS), rejection_rules)
    ) as checked_messages:
        on_time_rows = get_valid_messages(
            extract_valid_feed_rows(checked_messages, READINGS), READINGS
        )
        readings = on_time_rows.select(
            *READINGS.key, "message_id", "arrived_at", "value", EVENT_DAY
        )
        run_concurrently(
            lake.spark,
            lambda: upsert(
                lake.table("silver", "live_readings", EVENT_DAY),
                readings,
                READINGS.key,
                keep_earliest,
                batch,
            ),
            lambda: quarantine_messages(lake, "live_readings", checked_messages, batch),
        )


DEDUP_READINGS_CONSUMER = Consumer("live_readings", pass_readings_once)


def alert_consumer(rules: DataFrame, regions: DataFrame) -> Consumer:
    """Build a consumer that writes one row per on-time message and breached rule to `gold/live_alerts`."""
    merge_keys = ["message_id", "alert_rule_id"]

    def upsert_alerts(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
        breaches = evaluate_rules(
            get_on_time_rows(messages, READINGS), rules, regions
        ).filter("is_breached")
        alerts = breaches.select(
            "message_id",
            "rule.alert_rule_id",
            *READINGS.key,
            "value",
            "rule.threshold",
            "rule.direction",
            EVENT_DAY
        )
        deduplicate = partial(
            least_per_key, keys=merge_keys, order=["threshold", "direction"]
        )
        upsert(
            lake.table("gold", "live_alerts", EVENT_DAY),
            alerts,
            merge_keys,
            deduplicate,
            batch,
        )

    return Consumer("live_alerts", upsert_alerts)


def stream_dedup_readings(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Deduplicate gauge and buoy readings that are redelivered by overlapping polls."""
    lake = consume_input(
        Lake(spark, lake_dir), data_dir, DEDUP_READINGS_CONSUMER, batch_bytes
    )
    return lake.read("silver", "live_readings").drop(EVENT_DAY)


def stream_alert_evaluation(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Raise alerts from live gauge and buoy messages. Redelivered messages do not create duplicate alerts."""
    consumer = alert_consumer(*read_rules_and_regions(spark, data_dir))
    lake = consume_input(Lake(spark, lake_dir), data_dir, consumer, batch_bytes)
    return lake.read("gold", "live_alerts").drop(EVENT_DAY)
