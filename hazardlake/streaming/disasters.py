"""Detect new disasters and alert level changes in the polled alert feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import first_match, is_true
from hazardlake.functions.times import SECOND
from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.lookups import skew_safe
from hazardlake.operators.merge import revise
from hazardlake.operators.timelines import with_lag, with_running_max
from hazardlake.plans.silver.feeds import ARRIVAL_ORDER, UPDATES, level_rank
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import cached
from hazardlake.sources.tables import WriterOffset
from hazardlake.streaming.messages import decode_valid_rows
from hazardlake.streaming.runner import MAX_BYTES_PER_BATCH, Consumer, consume_input

_ITEM_COLUMNS = (*ARRIVAL_ORDER, "updated_at", "alert_level")


def detect_level_changes(items: DataFrame, last_known: DataFrame) -> DataFrame:
    """Return the items that introduce an event or change its alert level, starting from its `last_known` item.

    An item is dropped as stale if an earlier arrival has a later `updated_at`. An equal `updated_at` is a correction.
    """
    prior_state = last_known.select("event_id", F.struct(*_ITEM_COLUMNS).alias("known"))
    is_stale = F.col("updated_at") < F.col("known.updated_at")
    candidates = (
        items.distinct()
        .join(skew_safe(prior_state), "event_id", "left")
        .filter(~is_true(is_stale))
    )

    # Use short time buckets because a micro-batch may cover only a minute.
    with_max = with_running_max(
        candidates, ["event_id"], ARRIVAL_ORDER, "updated_at", "newest", span=SECOND
    )
    non_stale = with_max.filter(F.col("updated_at") == F.col("newest"))
    level = F.col("alert_level")
    previous = F.coalesce("previous.alert_level", "known.alert_level")
    change_kind = first_match(
        {"new": previous.isNull(), "raised": level_rank(level) > level_rank(previous)},
        "lowered",
    )
    return (
        with_lag(non_stale, ["event_id"], ARRIVAL_ORDER, ["alert_level"], span=SECOND)
        .filter(~previous.eqNullSafe(level))
        .withColumns({"previous_level": previous, "change_kind": change_kind})
        .select(
            "message_id",
            "event_id",
            "updated_at",
            "previous_level",
            "alert_level",
            "change_kind",
            "arrived_at",
        )
    )


def announce_level_changes(
    lake: Lake, messages: DataFrame, batch: WriterOffset
) -> None:
    """Append to `gold/disaster_level_changes`, and remember the items in `silver/live_disasters`.

    An event's changes are worked out from its earliest item in the batch on. Usually nothing stored is that
    recent, and they are simply appended; an item that was held up corrects the changes after it. The memory is a
    table rather than group state, which would hand all of a much-polled event's items to one task.
    """
    changes_table = lake.table("gold", "disaster_level_changes")
    if changes_table.has(batch):
        return
    with cached(
        decode_valid_rows(messages, UPDATES)
        .select("event_id", *_ITEM_COLUMNS)
        .distinct()
    ) as items:
        state = lake.table("silver", "live_disasters").append(items, batch).read()
        start_times = skew_safe(
            items.groupBy("event_id").agg(F.min("arrived_at").alias("_start"))
        )
        history = state.join(start_times, "event_id")
        needs_recompute = F.col("arrived_at") >= F.col("_start")
        last_known = greatest_per_key(
            history.filter(~needs_recompute),
            ["event_id"],
            ["updated_at", *ARRIVAL_ORDER],
        )
        recomputed = detect_level_changes(history.filter(needs_recompute), last_known)
        if changes_table.exists():
            existing = (
                changes_table.locate()
                .join(start_times, "event_id")
                .filter(needs_recompute)
                .drop("_start")
            )
            revise(changes_table, existing, recomputed, ["message_id"], batch)
        else:
            changes_table.replace(recomputed, batch)


LEVEL_CHANGE_CONSUMER = Consumer("disaster_levels", announce_level_changes)


def stream_disaster_level_changes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Detect new disasters and alert level changes, ignoring duplicate and stale items."""
    lake = consume_input(
        Lake(spark, lake_dir), data_dir, LEVEL_CHANGE_CONSUMER, batch_bytes
    )
    return lake.read("gold", "disaster_level_changes").drop("arrived_at")
