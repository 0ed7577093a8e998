"""Streaming pipeline through Bronze and Silver to a Gold table of hazards and nearby vessel counts."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all, zero_if_null
from hazardlake.functions.times import EVENT_DAY
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.nearby import summarise_nearby
from hazardlake.operators.proximity import SearchRadius
from hazardlake.plans.gold.disasters import SEVERE_ALERT_LEVELS, CORROBORATION_PROXIMITY
from hazardlake.plans.gold.quakes import SIGNIFICANT_MAGNITUDE
from hazardlake.plans.gold.vessels import VESSEL_PROXIMITY, vessel_points
from hazardlake.plans.silver.feed_tables import merge_landed, merge_streamed
from hazardlake.plans.silver.feeds import POSITIONS, QUAKES, UPDATES
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import checkpoint
from hazardlake.sources.tables import WriterOffset
from hazardlake.streaming.landing import BRONZE_CONSUMER, land_messages
from hazardlake.streaming.runner import MAX_BYTES_PER_BATCH, Consumer, consume_input

_FEEDS = (QUAKES, UPDATES, POSITIONS)
_HAZARD_KEY = ["hazard_kind", "event_id"]


def get_current_hazards(
    quakes: DataFrame, updates: DataFrame, min_magnitude: float
) -> DataFrame:
    """Return significant quakes, plus disasters whose latest update is active with an orange or red alert."""

    def to_hazard_schema(df: DataFrame, kind: str, *extra_cols) -> DataFrame:
        return df.select(
            F.lit(kind).alias("hazard_kind"),
            "event_id",
            "event_ts",
            "lat",
            "lon",
            "magnitude",
            *extra_cols,
        )

    latest = greatest_per_key(updates, ["event_id"], ["updated_at"])
    severe = latest.filter(
        F.col("is_active") & F.col("alert_level").isin(*SEVERE_ALERT_LEVELS)
    )
    return union_all(
        [
            to_hazard_schema(
                quakes.filter(F.col("magnitude") >= min_magnitude),
                "quake",
                F.col("event_ts").alias("at"),
            ),
            to_hazard_schema(
                severe,
                "disaster",
                F.coalesce("event_ts", "updated_at").alias("at"),
                "alert_level",
            ),
        ]
    )


def refresh_hazards(
    lake: Lake, min_magnitude: float, radius_by_kind: Mapping[str, SearchRadius]
) -> None:
    """Incrementally refresh `gold/live_hazards` from Silver, using a search radius per `hazard_kind`.

    A hazard's vessel count is recomputed only if the hazard changed, or a nearby position was added or removed
    since the Silver version recorded in the Gold table's offset.
    """
    gold = lake.table("gold", "live_hazards")
    positions = lake.table("silver", POSITIONS.silver_name)
    # Include the search radii in the writer name so that changing them invalidates the stored counts.
    offset = WriterOffset(
        f"{POSITIONS.silver_name} within {dict(radius_by_kind)}", positions.version()
    )

    def find_nearby_vessels(
        hazards: DataFrame, vessel_positions: DataFrame
    ) -> DataFrame:
        def find_for_kind(kind: str) -> DataFrame:
            anchors = hazards.filter(F.col("hazard_kind") == kind).select(
                *_HAZARD_KEY, "lat", "lon", "at"
            )
            return summarise_nearby(
                anchors, vessel_points(vessel_positions), radius_by_kind[kind]
            )

        return union_all(
            run_concurrently(
                lake.spark, *(partial(find_for_kind, kind) for kind in radius_by_kind)
            )
        )

    def with_vessel_count(hazards: DataFrame) -> DataFrame:
        nearby = find_nearby_vessels(hazards, positions.read()).groupBy(_HAZARD_KEY)
        counts = nearby.agg(F.count_distinct("vessel_id").alias("vessel_count"))
        return hazards.join(counts, _HAZARD_KEY, "left").select(
            *hazards.columns, zero_if_null("vessel_count")
        )

    quakes, updates = (
        lake.read("silver", feed.silver_name) for feed in (QUAKES, UPDATES)
    )
    hazards = checkpoint(get_current_hazards(quakes, updates, min_magnitude))
    if (last_version := gold.progress(offset.writer)) is None:
        gold.replace(with_vessel_count(hazards), offset)
        return
    changed_positions = positions.differences(
        last_version, offset.number, [*POSITIONS.key, "lat", "lon", EVENT_DAY]
    )
    affected = find_nearby_vessels(hazards, checkpoint(changed_positions)).select(
        _HAZARD_KEY
    )
    unchanged = (
        gold.read()
        .drop("vessel_count")
        .intersect(hazards)
        .join(affected.distinct(), _HAZARD_KEY, "anti")
    )
    reusable = checkpoint(gold.read().join(unchanged, _HAZARD_KEY, "semi"))
    gold.replace(
        with_vessel_count(hazards.join(reusable, _HAZARD_KEY, "anti")).unionByName(
            reusable
        ),
        offset,
    )


def hazard_consumer(
    min_magnitude: float, radius_by_kind: Mapping[str, SearchRadius]
) -> Consumer:
    """Extend the Bronze consumer to also merge into Silver and refresh Gold, reusing its checkpoint."""

    def land_and_refresh(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
        land_messages(lake, messages, batch)
        run_concurrently(
            lake.spark, *(partial(merge_streamed, lake, feed) for feed in _FEEDS)
        )
        refresh_hazards(lake, min_magnitude, radius_by_kind)

    return replace(BRONZE_CONSUMER, handle=land_and_refresh)


def stream_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    min_magnitude: float = SIGNIFICANT_MAGNITUDE,
    quake_reach: SearchRadius = VESSEL_PROXIMITY,
    disaster_reach: SearchRadius = CORROBORATION_PROXIMITY,
) -> DataFrame:
    """Maintain a live table of significant quakes and severe disasters with vessel counts, applying revisions."""
    lake = Lake(spark, lake_dir)
    radius_by_kind = {"quake": quake_reach, "disaster": disaster_reach}
    run_concurrently(
        spark, *(partial(merge_landed, lake, data_dir, feed) for feed in _FEEDS)
    )
    run_concurrently(spark, *(partial(merge_streamed, lake, feed) for feed in _FEEDS))
    refresh_hazards(lake, min_magnitude, radius_by_kind)
    consume_input(
        lake, data_dir, hazard_consumer(min_magnitude, radius_by_kind), batch_bytes
    )
    return lake.read("gold", "live_hazards").drop("at")
