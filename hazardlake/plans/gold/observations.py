"""Cleaned records from all sources in a common schema, for cross-source queries."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.plans.silver.feed_tables import publish_feed
from hazardlake.plans.silver.feeds import (
    POSITIONS,
    QUAKES,
    READINGS,
    UPDATES,
    level_rank,
    read_clean,
)
from hazardlake.plans.silver.fires import publish_detections, read_detections
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake

KINDS = ("detection", "quake", "position", "gauge_reading", "buoy_reading", "update")

_FEEDS = (QUAKES, POSITIONS, READINGS, UPDATES)


def is_kind(kind: str) -> Column:
    if kind not in KINDS:
        raise ValueError(f"Unknown kind of observation: {kind}")
    return F.col("kind") == kind


@dataclass(frozen=True)
class CleanSources:
    """Cleaned DataFrames for the five observation tables."""

    detections: DataFrame
    quakes: DataFrame
    positions: DataFrame
    readings: DataFrame
    updates: DataFrame

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> "CleanSources":
        """Read and clean the input tables on the fly."""
        return cls(
            read_detections(spark, data_dir),
            *(read_clean(spark, data_dir, feed) for feed in _FEEDS),
        )

    @classmethod
    def from_lake(cls, lake: Lake) -> "CleanSources":
        """Read the Silver tables written by an earlier run."""
        return cls(
            lake.read("silver", "fires"),
            *(lake.read("silver", feed.silver_name) for feed in _FEEDS),
        )

    @classmethod
    def publish(cls, lake: Lake, data_dir: str) -> "CleanSources":
        """Build any missing Silver tables, then read them all."""

        def build_if_missing(
            silver_name: str,
            input_name: str,
            write: Callable[[Lake, DataFrame], object],
        ) -> None:
            if not lake.table("silver", silver_name).exists():
                write(lake, read_input(lake.spark, data_dir, input_name))

        feed_tasks = (
            partial(
                build_if_missing,
                feed.silver_name,
                feed.table_name,
                partial(publish_feed, feed=feed),
            )
            for feed in _FEEDS
        )
        run_concurrently(
            lake.spark,
            partial(build_if_missing, "fires", "fire_bronze", publish_detections),
            *feed_tasks,
        )
        return cls.from_lake(lake)

    def observations(self) -> DataFrame:
        """Union all sources into a common schema: `kind`, `entity_id`, `at`, `lat`, `lon`, `cell` and `measure`.

        Depending on the source, `measure` is fire power, magnitude, speed, the reading value or the alert level rank.
        """

        def to_common_schema(
            df: DataFrame, kind: Column, entity_col: str, time_col: str, measure: Column
        ) -> DataFrame:
            return df.select(
                kind.alias("kind"),
                F.col(entity_col).alias("entity_id"),
                F.col(time_col).alias("at"),
                *("lat", "lon", "cell"),
                measure.cast("double").alias("measure"),
            )

        # Literal kinds let Spark prune the other sources from the plan when filtering on `kind`.
        reading_kind = F.when(
            F.col("station_kind") == "gauge", "gauge_reading"
        ).otherwise("buoy_reading")
        return union_all(
            [
                to_common_schema(
                    self.detections,
                    F.lit("detection"),
                    "data_id",
                    "detected_at",
                    F.col("frp"),
                ),
                to_common_schema(
                    self.quakes,
                    F.lit("quake"),
                    "event_id",
                    "event_ts",
                    F.col("magnitude"),
                ),
                to_common_schema(
                    self.positions,
                    F.lit("position"),
                    "vessel_id",
                    "observed_at",
                    F.col("speed_knots"),
                ),
                to_common_schema(
                    self.readings,
                    reading_kind,
                    "station_id",
                    "observed_at",
                    F.col("value"),
                ),
                to_common_schema(
                    self.updates,
                    F.lit("update"),
                    "event_id",
                    "updated_at",
                    level_rank("alert_level"),
                ),
            ]
        )
