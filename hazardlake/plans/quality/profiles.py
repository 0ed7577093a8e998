"""Time series profiling for post-load validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import first_match, union_all
from hazardlake.functions.text import iso_date, number
from hazardlake.operators.dedup import find_duplicate_keys
from hazardlake.plans.ingestion.pages import ECONOMIC_SERIES, parse_page_records
from hazardlake.sources.inputs import read_input
from hazardlake.sources.scratch import materialize

# The source's sentinel for a missing value.
MISSING_MARKER = "."


def profile_series(records: DataFrame) -> DataFrame:
    """Profile records per series and overall. Expects `series_id`, `batch_id` and string `date` and `value` columns."""
    value = F.col("value")
    value_categories = {
        "null_values": value.isNull(),
        "marker_values": value == MISSING_MARKER,
        "numeric_values": number(value).isNotNull(),
        "other_values": F.lit(True),
    }
    # Parsing is expensive, so materialize the records for both aggregation levels and the duplicate check.
    parsed = materialize(
        records.select(
            "series_id",
            "batch_id",
            "date",
            iso_date("date").alias("day"),
            first_match(value_categories).alias("kind"),
        )
    )
    duplicates = find_duplicate_keys(parsed, ["series_id", "date"]).select(
        "series_id", F.lit(True).alias("is_repeat")
    )
    unioned = union_all([parsed, duplicates])
    metrics: list[Column] = [
        F.count("kind").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_distinct("series_id").alias("series_count"),
        F.min("day").alias("earliest_date"),
        F.max("day").alias("latest_date"),
        *(
            F.count_if(F.col("kind") == category).alias(category)
            for category in value_categories
        ),
        F.count("is_repeat").alias("duplicate_keys"),
    ]
    per_series = unioned.groupBy(F.lit("series").alias("level"), "series_id").agg(
        *metrics
    )
    return union_all([per_series, unioned.agg(F.lit("all").alias("level"), *metrics)])


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the economic series: rows, batches, date range, missing values and duplicate dates."""
    return profile_series(
        parse_page_records(read_input(spark, data_dir, "json_pages"), ECONOMIC_SERIES)
    )
