"""Data-quality checks on landed data: nulls, unique keys, accepted values and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all
from hazardlake.functions.text import trim_to_null
from hazardlake.operators.checks import (
    TableChecks,
    summarise_checks,
    count_orphans_by_key,
)
from hazardlake.operators.rules import get_current_rules, normalise_rules
from hazardlake.plans.silver.feeds import (
    FEEDS,
    READINGS,
    Feed,
    message_rejection_rules,
    normalise_messages,
    get_valid_messages,
)
from hazardlake.plans.silver.fires import CONFIDENCES, has_negative_power
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake


def feed_checks(messages: DataFrame, feed: Feed) -> TableChecks:
    """Build the checks for a live feed. A null category passes the accepted-values check."""
    rejection_rules = message_rejection_rules(feed)
    failure_conditions = {
        "id_not_null": rejection_rules["missing_id"],
        "time_not_null": rejection_rules["missing_time"],
        "not_future": rejection_rules["future_time"],
        "located": rejection_rules["bad_location"],
    }
    if feed.category:
        column, accepted_values = feed.category
        failure_conditions["accepted_values"] = ~F.col(column).isin(*accepted_values)
    return TableChecks(
        feed.table_name,
        normalise_messages(messages, feed),
        failure_conditions,
        unique={"unique_key": feed.key},
    )


def fire_checks(bronze: DataFrame, listing: DataFrame) -> TableChecks:
    """Build the checks for the Bronze fire table, including that each row's source file is still listed."""
    failure_conditions = {
        "accepted_values": ~F.lower(trim_to_null("confidence")).isin(*CONFIDENCES),
        "power_not_negative": has_negative_power(),
    }
    foreign_keys = {"file_exists": ("_source_file", listing.select("object_key"))}
    return TableChecks(
        "fire_bronze", bronze, failure_conditions, foreign_keys=foreign_keys
    )


def run_suite(lake: Lake, name: str, suite: list[TableChecks]) -> DataFrame:
    """Write the failing rows to `audit/<name>_failures` and the check results to `audit/<name>_results`."""
    failures = lake.publish(
        "audit", f"{name}_failures", union_all(checks.failures() for checks in suite)
    )
    return lake.publish("audit", f"{name}_results", summarise_checks(suite, failures))


def quality_tests(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the checks on the landed tables, write the failing rows, and return each check's result."""
    suite = [
        feed_checks(read_input(spark, data_dir, feed.table_name), feed)
        for feed in FEEDS
    ]
    suite.append(
        fire_checks(
            read_input(spark, data_dir, "fire_bronze"),
            read_input(spark, data_dir, "raw_objects"),
        )
    )
    return run_suite(Lake(spark, lake_dir), "input_test", suite)


def relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys across Bronze, the run log, the raw store and the configuration."""

    def read_keys(table_name: str, column: str) -> DataFrame:
        return read_input(spark, data_dir, table_name).select(column)

    rules = normalise_rules(
        get_current_rules(read_input(spark, data_dir, "alert_rule_log"))
    )
    readings = get_valid_messages(
        read_input(spark, data_dir, READINGS.table_name), READINGS
    )
    relationships = {
        "bronze_file": (
            read_keys("fire_bronze", "_source_file"),
            read_keys("raw_objects", "object_key"),
        ),
        "bronze_run": (
            read_keys("fire_bronze", "_batch_id"),
            read_keys("ingest_runs", "batch_id"),
        ),
        "response_run": (
            read_keys("fire_responses", "batch_id"),
            read_keys("ingest_runs", "batch_id"),
        ),
        "rule_region": (
            rules.select("region_id"),
            read_keys("watch_region", "region_id"),
        ),
        "rule_station": (
            rules.select("station_id"),
            readings.select("station_id").distinct(),
        ),
    }
    return union_all(
        count_orphans_by_key(child_keys, parent_keys).select(
            F.lit(name).alias("relationship"),
            F.col("missing_key").cast("string"),
            "child_rows",
        )
        for name, (child_keys, parent_keys) in relationships.items()
    )
