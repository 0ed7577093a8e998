"""SCD Type 2 snapshots of disasters and stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.history import build_scd2_history
from hazardlake.operators.lookups import skew_safe
from hazardlake.operators.merge import upsert
from hazardlake.operators.portions import split_by_range
from hazardlake.operators.timelines import with_row_number
from hazardlake.plans.silver.feeds import (
    ARRIVAL_ORDER,
    READINGS,
    UPDATES,
    read_clean,
    get_valid_messages,
)
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import checkpoint

_DISASTER_STATE = ("alert_level", "is_active")
_STATION_STATE = ("station_name", "lat", "lon")


def build_disaster_versions(updates: DataFrame) -> DataFrame:
    """Build numbered SCD2 versions of each disaster's alert level and active flag from cleaned updates."""
    history = checkpoint(
        build_scd2_history(updates, ["event_id"], "updated_at", _DISASTER_STATE)
    )
    return with_row_number(history, ["event_id"], ["valid_from"], "version_no").select(
        "event_id",
        F.col("version_no").cast("int"),
        *_DISASTER_STATE,
        "valid_from",
        "valid_to",
        "is_current"
    )


def merge_disaster_history(lake: Lake, messages: DataFrame) -> None:
    """Merge new messages into `snapshots/disasters`.

    A late-arriving update can split an existing version, and resolving the split requires the updates
    before and after it. Observed states are therefore upserted into a separate table, from which the
    versions of affected events are recomputed. Both steps are idempotent.
    """
    states = lake.table("snapshots", "disaster_states")
    snapshot = lake.table("snapshots", "disasters")
    updates = get_valid_messages(messages, UPDATES).select(
        *UPDATES.key, *ARRIVAL_ORDER, *_DISASTER_STATE
    )
    upsert(
        states,
        updates,
        UPDATES.key,
        lambda df: greatest_per_key(df, UPDATES.key, ARRIVAL_ORDER),
    )
    if not snapshot.exists():
        snapshot.replace(build_disaster_versions(states.read()))
        return
    changed_keys = skew_safe(updates.select("event_id").distinct())
    recomputed = build_disaster_versions(
        states.read().join(changed_keys, "event_id", "semi")
    )
    snapshot.replace(
        snapshot.read().join(changed_keys, "event_id", "anti").unionByName(recomputed)
    )


def build_station_versions(readings: DataFrame) -> DataFrame:
    """Build SCD2 versions of each station's name and position from cleaned readings with a non-null name."""
    named_readings = readings.filter(F.isnotnull("station_name"))
    states = greatest_per_key(
        named_readings, ["station_id", "observed_at"], ARRIVAL_ORDER
    )
    history = build_scd2_history(states, ["station_id"], "observed_at", _STATION_STATE)
    return history.select(
        "station_id", "valid_from", "valid_to", *_STATION_STATE, "is_current"
    )


def disaster_scd2_snapshot(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, steps: int = 2
) -> DataFrame:
    """Build the SCD2 snapshot of disaster alert levels and active flags, merging `steps` batches by arrival time."""
    lake = Lake(spark, lake_dir)
    for batch in split_by_range(
        read_input(spark, data_dir, UPDATES.table_name), F.col("arrived_at"), steps
    ):
        merge_disaster_history(lake, batch)
    return lake.read("snapshots", "disasters")


def station_scd2_snapshot(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the SCD2 snapshot of gauge and buoy names and positions."""
    history = build_station_versions(read_clean(spark, data_dir, READINGS))
    return Lake(spark, lake_dir).publish("snapshots", "stations", history)
