"""Detection of gauge and buoy faults that only show up across multiple readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.times import DAY, HOUR, hours_between
from hazardlake.operators.timelines import find_runs
from hazardlake.plans.gold.stations import STATION_SERIES_KEY, filter_non_null_readings
from hazardlake.plans.silver.feeds import READINGS, read_clean


def find_flatline_runs(
    readings: DataFrame,
    min_duration: timedelta = DAY,
    min_readings: int = 5,
    max_gap: timedelta = 12 * HOUR,
) -> DataFrame:
    """Find runs of consecutive identical values. A run ends at a different value or a gap longer than `max_gap`.

    `next_reading_at` is the time of the first reading after the run; null if there is none yet.
    """
    return (
        find_runs(
            filter_non_null_readings(readings),
            STATION_SERIES_KEY,
            "observed_at",
            F.array("value"),
            max_gap,
        )
        .select(
            *STATION_SERIES_KEY,
            F.col("first_at").alias("stuck_from"),
            F.col("next_at").alias("next_reading_at"),
            F.col("label").alias("value"),
            F.col("row_count").alias("reading_count"),
            hours_between("first_at", "last_at").alias("stuck_hours"),
        )
        .filter(
            (F.col("stuck_hours") >= min_duration / HOUR)
            & (F.col("reading_count") >= min_readings)
        )
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at a constant value, whose readings look fresh and stable despite the fault."""
    return find_flatline_runs(read_clean(spark, data_dir, READINGS))
