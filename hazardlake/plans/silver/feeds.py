"""The live feeds: vessel positions, earthquakes, gauge and buoy readings, and disaster alerts.

All four are staged the same way: reject invalid rows, normalise strings and keep the latest row per
natural key. Validation runs before deduplication, so an invalid revision never supersedes a valid one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlake.functions.columns import finite_or_null, is_true
from hazardlake.functions.geo import grid_cell, has_valid_coordinates
from hazardlake.functions.text import number, trim_to_null
from hazardlake.functions.times import EVENT_DAY, utc_day
from hazardlake.operators.checks import row_as_json
from hazardlake.operators.dedup import greatest_per_key
from hazardlake.plans.silver.validity import get_rejected_rows, get_valid_rows
from hazardlake.sources.inputs import SCHEMAS, read_input

# Metrics by station kind, alert levels in ascending severity, and the sentinel value for a missing reading.
STATION_METRICS = {
    "gauge": ("gauge_height", "discharge"),
    "buoy": ("wave_height", "pressure"),
}
ALERT_LEVELS = ("green", "orange", "red")
MISSING_READING = -999999

ARRIVAL_ORDER = ("arrived_at", "message_id")
STREAM_LINEAGE_COLUMNS = ("_batch_id", "_source_system", "_source_file")

_LOWERCASE_COLUMNS = ("metric", "event_type", "alert_level")


def _reading_columns() -> dict[str, Column]:
    is_gauge = F.col("metric").isin(*STATION_METRICS["gauge"])
    return {
        "station_kind": F.when(is_gauge, "gauge").otherwise("buoy"),
        "value": F.nullif(number("value_text"), F.lit(float(MISSING_READING))),
    }


@dataclass(frozen=True)
class Feed:
    """Staging configuration for a feed.

    `sources` lists its producers on the message stream. A row with a null `measure` is incomplete but
    valid. `category` holds a column name and its allowed values, and `derived` returns the columns
    added in Silver.
    """

    table_name: str
    silver_name: str
    sources: tuple[str, ...]
    id_column: str
    time_column: str
    key: tuple[str, ...]
    measure: str
    category: tuple[str, tuple[str, ...]] | None = None
    derived: Callable[[], dict[str, Column]] = dict

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(SCHEMAS[self.table_name])


POSITIONS = Feed(
    table_name="vessel_positions",
    silver_name="vessel_positions",
    sources=("vessel_positions",),
    id_column="vessel_id",
    time_column="observed_at",
    key=("observed_at", "vessel_id"),
    measure="speed_knots",
)
QUAKES = Feed(
    table_name="quake_reports",
    silver_name="earthquakes",
    sources=("earthquakes",),
    id_column="event_id",
    time_column="event_ts",
    key=("event_id",),
    measure="magnitude",
)
READINGS = Feed(
    table_name="station_readings",
    silver_name="station_readings",
    sources=("water_gauges", "ocean_buoys"),
    id_column="station_id",
    time_column="observed_at",
    key=("station_id", "metric", "observed_at"),
    measure="value",
    category=("metric", STATION_METRICS["gauge"] + STATION_METRICS["buoy"]),
    derived=_reading_columns,
)
UPDATES = Feed(
    table_name="disaster_updates",
    silver_name="disaster_updates",
    sources=("disaster_alerts",),
    id_column="event_id",
    time_column="updated_at",
    key=("updated_at", "event_id"),
    measure="is_active",
    category=("alert_level", ALERT_LEVELS),
)
FEEDS = (POSITIONS, QUAKES, READINGS, UPDATES)


def level_rank(level: Column | str) -> Column:
    """Return an alert level's severity rank: 1 for green, 2 for orange, 3 for red."""
    return F.find_in_set(level, F.lit(",".join(ALERT_LEVELS)))


def normalise_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Normalise string columns and convert NaN and infinite values to null."""

    def normalise_column(name: str, data_type: str) -> Column:
        if data_type != "string":
            return finite_or_null(name) if data_type == "double" else F.col(name)
        if name == feed.id_column:
            return F.upper(trim_to_null(name))
        return (
            F.lower(trim_to_null(name))
            if name in _LOWERCASE_COLUMNS
            else trim_to_null(name)
        )

    return messages.select(
        *(
            normalise_column(name, data_type).alias(name)
            for name, data_type in messages.dtypes
        )
    )


def message_rejection_rules(feed: Feed) -> dict[str, Column]:
    """Return rejection conditions keyed by reason. They give the same result on raw and normalised rows."""
    rules = {
        "missing_id": trim_to_null(feed.id_column).isNull(),
        "missing_time": F.isnull(feed.time_column),
        "future_time": F.col(feed.time_column) > F.col("arrived_at"),
        "bad_location": ~has_valid_coordinates(),
    }
    if feed.category:
        name, allowed_values = feed.category
        rules["bad_category"] = ~is_true(F.lower(F.trim(name)).isin(*allowed_values))
    return rules


def get_valid_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return normalised valid messages, including duplicates and superseded revisions."""
    return _with_derived(_normalise_valid_messages(messages, feed), feed)


def clean_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid message for each natural key."""
    return _with_derived(
        greatest_per_key(
            _normalise_valid_messages(messages, feed), feed.key, ARRIVAL_ORDER
        ),
        feed,
    )


def read_clean(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return clean_messages(read_input(spark, data_dir, feed.table_name), feed)


def with_lineage(messages: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's columns plus `STREAM_LINEAGE_COLUMNS`, which are null for non-streamed messages."""
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in STREAM_LINEAGE_COLUMNS
        if name not in messages.columns
    }
    return messages.withColumns(missing_columns).select(
        *feed.schema.names, *STREAM_LINEAGE_COLUMNS
    )


def common_columns(feed: Feed) -> list[Column]:
    """Map a feed's normalised columns to the schema shared by all feeds. Alerts use magnitude as their measure."""
    return [
        F.col(feed.id_column).alias("entity_id"),
        (F.col("metric") if "metric" in feed.key else F.lit(None).cast("string")).alias(
            "metric"
        ),
        F.col(feed.time_column).alias("event_time"),
        F.col("lat"),
        F.col("lon"),
        F.col("magnitude" if feed is UPDATES else feed.measure).alias("measure"),
    ]


def get_rejected_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid messages in the shared quarantine schema, with lineage and the original row as JSON."""
    df = with_lineage(messages, feed).withColumn(
        "rejected_row", row_as_json(feed.schema.names)
    )
    rejected = normalise_messages(
        get_rejected_rows(df, message_rejection_rules(feed)), feed
    ).withColumns(feed.derived())
    return rejected.select(
        F.lit(feed.table_name).alias("table_name"),
        *("message_id", "arrived_at", *common_columns(feed)),
        F.isnotnull("_batch_id").alias("is_streamed"),
        *(F.col(name).alias(name.removeprefix("_")) for name in STREAM_LINEAGE_COLUMNS),
        *("rejection_reason", "rejection_timestamp", "rejected_row"),
    )


def _normalise_valid_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    return normalise_messages(
        get_valid_rows(messages, message_rejection_rules(feed)), feed
    )


def _with_derived(df: DataFrame, feed: Feed) -> DataFrame:
    return df.withColumns(
        {**feed.derived(), "cell": grid_cell(), EVENT_DAY: utc_day(feed.time_column)}
    )
