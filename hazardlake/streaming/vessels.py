"""Track the latest vessel positions and join live positions to nearby live earthquakes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.times import EVENT_DAY
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.merge import KEY_BUCKET, key_bucket, upsert
from hazardlake.operators.proximity import SearchRadius, proximity_join
from hazardlake.plans.gold.quakes import SIGNIFICANT_MAGNITUDE
from hazardlake.plans.gold.vessels import VESSEL_PROXIMITY
from hazardlake.plans.silver.feeds import ARRIVAL_ORDER, POSITIONS, QUAKES, Feed
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import cached
from hazardlake.sources.tables import WriterOffset
from hazardlake.streaming.messages import get_on_time_rows, decode_valid_rows
from hazardlake.streaming.runner import MAX_BYTES_PER_BATCH, Consumer, consume_input

_POSITION_COLUMNS = ("lat", "lon", "speed_knots", "cell")


def keep_last_sightings(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
    """Upsert each vessel's latest position (`sighting`) and latest non-null name (`naming`) into `gold/live_vessels`."""
    order_columns = ("observed_at", *ARRIVAL_ORDER)
    reports = decode_valid_rows(messages, POSITIONS).select(
        "vessel_id",
        key_bucket("vessel_id"),
        F.struct(*order_columns, *_POSITION_COLUMNS).alias("sighting"),
        F.when(
            F.isnotnull("vessel_name"), F.struct(*order_columns, "vessel_name")
        ).alias("naming"),
    )

    def get_latest_per_vessel(df: DataFrame) -> DataFrame:
        return df.groupBy("vessel_id", KEY_BUCKET).agg(
            *(F.max(name).alias(name) for name in ("sighting", "naming"))
        )

    upsert(
        lake.table("gold", "live_vessels", KEY_BUCKET),
        get_latest_per_vessel(reports),
        ["vessel_id"],
        get_latest_per_vessel,
        batch,
    )


LATEST_POSITIONS_CONSUMER = Consumer("live_vessels", keep_last_sightings)


def quake_proximity_consumer(
    min_magnitude: float = SIGNIFICANT_MAGNITUDE, reach: SearchRadius = VESSEL_PROXIMITY
) -> Consumer:
    """Build a consumer that joins significant quake reports to nearby positions in `gold/live_quake_vessels`.

    Both sides are stored, and each side's new rows are joined to all rows of the other, so arrival order does
    not matter. Each join is sized from its data, so skewed areas such as busy ports are split as needed.
    """

    def select_points(df: DataFrame, feed: Feed) -> DataFrame:
        event_time = F.col(feed.time_column).alias("at")
        return df.select(
            "message_id", feed.id_column, "lat", "lon", event_time, EVENT_DAY
        ).distinct()

    def join_nearby(quakes: DataFrame, positions: DataFrame) -> DataFrame:
        return proximity_join(quakes, positions, reach).select(
            F.col("anchor.message_id").alias("quake_message_id"),
            F.col("point.message_id").alias("position_message_id"),
            *("event_id", "vessel_id", "distance_km", "gap_s", f"anchor.{EVENT_DAY}"),
        )

    def upsert_matches(lake: Lake, messages: DataFrame, batch: WriterOffset) -> None:
        significant_quakes = get_on_time_rows(messages, QUAKES).filter(
            F.col("magnitude") >= min_magnitude
        )
        with (
            cached(select_points(significant_quakes, QUAKES)) as new_quakes,
            cached(
                select_points(get_on_time_rows(messages, POSITIONS), POSITIONS)
            ) as new_positions,
        ):
            quakes, positions = run_concurrently(
                lake.spark,
                lambda: lake.table("silver", "live_quakes", EVENT_DAY)
                .append(new_quakes, batch)
                .read(),
                lambda: lake.table("silver", "live_positions", EVENT_DAY)
                .append(new_positions, batch)
                .read(),
            )
            matches = join_nearby(new_quakes, positions).union(
                join_nearby(quakes, new_positions)
            )
            table = lake.table("gold", "live_quake_vessels", EVENT_DAY)
            upsert(
                table,
                matches,
                ["quake_message_id", "position_message_id"],
                lambda df: df.distinct(),
                batch,
            )

    return Consumer("live_quake_vessels", upsert_matches)


def stream_latest_vessel_position(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain a live table of each vessel's latest position. Late messages never overwrite a newer position."""
    vessels = consume_input(
        Lake(spark, lake_dir), data_dir, LATEST_POSITIONS_CONSUMER, batch_bytes
    ).read("gold", "live_vessels")
    sighting_columns = (
        f"sighting.{name}" for name in ("observed_at", *_POSITION_COLUMNS)
    )
    return vessels.select("vessel_id", *sighting_columns, "naming.vessel_name")


def stream_quake_vessel_proximity(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    min_magnitude: float = SIGNIFICANT_MAGNITUDE,
    reach: SearchRadius = VESSEL_PROXIMITY,
) -> DataFrame:
    """Join live reports of significant earthquakes to nearby live vessel positions."""
    lake = consume_input(
        Lake(spark, lake_dir),
        data_dir,
        quake_proximity_consumer(min_magnitude, reach),
        batch_bytes,
    )
    return lake.read("gold", "live_quake_vessels").drop(EVENT_DAY)
