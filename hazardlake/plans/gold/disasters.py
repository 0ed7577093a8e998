"""Corroboration and reconciliation of disaster alerts with observations from other sources."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import AS_OF
from hazardlake.functions.columns import first_match, is_true, zero_if_null
from hazardlake.functions.times import hours_between, timestamp_literal
from hazardlake.operators.dedup import greatest_per_key, least_per_key
from hazardlake.operators.nearby import summarise_nearby
from hazardlake.operators.proximity import SearchRadius, proximity_join
from hazardlake.plans.gold.observations import CleanSources, is_kind
from hazardlake.plans.gold.quakes import quake_points
from hazardlake.plans.silver.feeds import QUAKES, UPDATES, read_clean
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import checkpoint

SEVERE_ALERT_LEVELS = ("orange", "red")
CORROBORATION_PROXIMITY = SearchRadius(radius_km=250, window=timedelta(hours=24))

# Two reports within these tolerances are treated as the same earthquake.
QUAKE_MATCH_PROXIMITY = SearchRadius(radius_km=100, window=timedelta(seconds=60))
MAGNITUDE_TOLERANCE = 0.5


def get_latest_updates(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return each event's latest update at or before `as_of`."""
    return greatest_per_key(
        updates.filter(F.col("updated_at") <= timestamp_literal(as_of)),
        ["event_id"],
        ["updated_at"],
    )


def count_corroborating_observations(
    sources: CleanSources,
    as_of: datetime,
    reach: SearchRadius = CORROBORATION_PROXIMITY,
) -> DataFrame:
    """Count nearby observations from other sources around the onset of each active orange or red event.

    An earthquake's own entry in the seismic catalogue is counted separately, as it is not additional evidence.
    """
    event_cols = ("event_id", "event_type", "alert_level", "country")
    is_severe = F.col("is_active") & F.col("alert_level").isin(*SEVERE_ALERT_LEVELS)
    onset = F.coalesce("event_ts", "updated_at").alias("at")
    latest_updates = get_latest_updates(sources.updates, as_of).filter(is_severe)
    severe_events = checkpoint(
        latest_updates.select(
            *event_cols, "updated_at", "magnitude", "lat", "lon", onset
        )
    )
    # Keep only the attributes the counts need, so that observations can be pre-aggregated. Quakes stay distinct.
    observations = (
        sources.observations()
        .filter(~is_kind("update"))
        .select(
            *("kind", "lat", "lon", "at"),
            F.when(is_kind("position") | is_kind("quake"), F.col("entity_id")).alias(
                "entity_id"
            ),
            F.when(is_kind("quake"), F.col("measure")).alias("quake_magnitude"),
            (
                (is_kind("gauge_reading") | is_kind("buoy_reading"))
                & F.isnotnull("measure")
            ).alias("has_value"),
        )
    )
    is_same_quake = is_true(
        (F.col("event_type") == "earthquake")
        & (F.col("nearest_gap_s") <= QUAKE_MATCH_PROXIMITY.window.total_seconds())
        & (F.col("distance_km") <= QUAKE_MATCH_PROXIMITY.radius_km)
        & _magnitudes_agree(F.col("magnitude"), F.col("quake_magnitude"))
    )

    def count_points_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("point_count")))

    counts = {
        "same_quake_count": count_points_if(is_kind("quake") & is_same_quake),
        "quake_count": count_points_if(is_kind("quake") & ~is_same_quake),
        "fire_count": count_points_if(is_kind("detection")),
        "gauge_count": count_points_if(is_kind("gauge_reading") & F.col("has_value")),
        "buoy_count": count_points_if(is_kind("buoy_reading") & F.col("has_value")),
        "vessel_count": F.count_distinct(
            F.when(is_kind("position"), F.col("entity_id"))
        ),
    }
    nearby = summarise_nearby(
        severe_events.select("event_id", "event_type", "magnitude", "lat", "lon", "at"),
        observations,
        reach,
    )
    nearby = nearby.groupBy("event_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return severe_events.join(nearby, "event_id", "left").select(
        *event_cols,
        hours_between("updated_at", timestamp_literal(as_of)).alias(
            "hours_since_update"
        ),
        *map(zero_if_null, counts),
    )


def reconcile_earthquakes(
    quakes: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Deduplicate earthquakes across the catalogue and the alerts, preferring the catalogue's values.

    A quake and an alert are merged only if each is the other's closest candidate in time.
    """
    alerts = get_latest_updates(updates, as_of).filter(
        F.col("event_type") == "earthquake"
    )
    candidates = checkpoint(
        proximity_join(
            quake_points(alerts, "magnitude", "alert_level"),
            quake_points(quakes, "magnitude"),
            QUAKE_MATCH_PROXIMITY,
        )
        .filter(_magnitudes_agree(F.col("anchor.magnitude"), F.col("point.magnitude")))
        .select(
            F.col("point.event_id").alias("quake_id"),
            F.col("anchor.event_id").alias("disaster_id"),
            "alert_level",
            F.abs("gap_s").alias("gap_s"),
        )
    )
    matches = least_per_key(candidates, ["quake_id"], ["gap_s", "disaster_id"]).join(
        least_per_key(candidates, ["disaster_id"], ["gap_s", "quake_id"]),
        ["quake_id", "disaster_id"],
        "semi",
    )
    event_cols = ("event_ts", "lat", "lon", "magnitude")
    catalogue_events = quakes.select(
        F.col("event_id").alias("quake_id"), *event_cols
    ).join(matches, "quake_id", "left")
    alert_events = alerts.select(
        F.col("event_id").alias("disaster_id"), *event_cols, "alert_level"
    )
    events = catalogue_events.unionByName(
        alert_events.join(matches, "disaster_id", "anti"), allowMissingColumns=True
    )
    origin = first_match(
        {"alerts": F.isnull("quake_id"), "catalogue": F.isnull("disaster_id")},
        otherwise="both",
    )
    return events.select(
        "quake_id", "disaster_id", origin.alias("origin"), *event_cols, "alert_level"
    )


def disaster_corroboration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    reach: SearchRadius = CORROBORATION_PROXIMITY
) -> DataFrame:
    """List active orange and red disasters with counts of nearby observations from the five other sources."""
    return count_corroborating_observations(
        CleanSources.from_inputs(spark, data_dir), as_of, reach
    )


def event_reconciliation(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the seismic catalogue with the disaster alerts, deduplicating earthquakes reported in both."""
    events = reconcile_earthquakes(
        read_clean(spark, data_dir, QUAKES), read_clean(spark, data_dir, UPDATES), as_of
    )
    return Lake(spark, lake_dir).publish("gold", "dim_earthquake_event", events)


def _magnitudes_agree(left: Column, right: Column) -> Column:
    # Round to absorb floating-point error: 4.4 - 3.9 evaluates to slightly more than 0.5.
    return F.round(F.abs(left - right), 6) <= MAGNITUDE_TOLERANCE
