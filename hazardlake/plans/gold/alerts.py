"""Evaluation of readings against current or point-in-time alert rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.times import EVENT_DAY
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.history import is_valid_at
from hazardlake.operators.rules import (
    evaluate_rules,
    build_rule_history,
    normalise_rules,
)
from hazardlake.plans.gold.facts import Source, publish_fact
from hazardlake.plans.gold.stations import read_rules_and_regions
from hazardlake.plans.silver.feeds import READINGS, read_clean
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake


def publish_alert_star(
    lake: Lake, readings: Source, rules: DataFrame, regions: DataFrame
) -> DataFrame:
    """Write `dim_alert_rule` and `fact_alert_evaluation`, and return the fact table."""

    def build_facts(df: DataFrame) -> DataFrame:
        return evaluate_rules(df, rules, regions).select(
            *READINGS.key,
            *(
                "rule.alert_rule_id",
                "value",
                "rule.threshold",
                "rule.direction",
                "margin",
                "is_breached",
            ),
            EVENT_DAY,
        )

    return run_concurrently(
        lake.spark,
        lambda: publish_fact(
            lake, "fact_alert_evaluation", readings, build_facts, rules, regions
        ),
        lambda: lake.publish(
            "gold", "dim_alert_rule", normalise_rules(rules).drop("is_deleted")
        ),
    )[0]


def find_point_in_time_breaches(
    readings: DataFrame, rule_log: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return readings that breached the rule version in effect at their observation time."""
    evaluated = evaluate_rules(readings, build_rule_history(rule_log), regions)
    was_in_effect = is_valid_at("observed_at", "rule.valid_from", "rule.valid_to")
    return evaluated.filter(was_in_effect & F.col("is_breached")).select(
        *READINGS.key,
        "rule.alert_rule_id",
        "rule.row_version",
        "rule.threshold",
        "value",
    )


def alert_evaluation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Evaluate every gauge and buoy reading against the active rules that apply to it."""
    readings = read_clean(spark, data_dir, READINGS)
    fact = publish_alert_star(
        Lake(spark, lake_dir), readings, *read_rules_and_regions(spark, data_dir)
    )
    return fact.drop(EVENT_DAY)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct historical alerts by evaluating each reading against the rule versions in effect at the time."""
    rule_log = read_input(spark, data_dir, "alert_rule_log")
    regions = read_input(spark, data_dir, "watch_region")
    return find_point_in_time_breaches(
        read_clean(spark, data_dir, READINGS), rule_log, regions
    )
