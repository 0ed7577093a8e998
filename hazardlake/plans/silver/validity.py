"""Split rows into valid and rejected sets. Every input row ends up in exactly one of them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import all_matches, any_of
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.sources.lake import Lake


def get_valid_rows(df: DataFrame, rejection_rules: Mapping[str, Column]) -> DataFrame:
    """Return rows that match none of the rejection rules."""
    return df.filter(~any_of(rejection_rules.values()))


def get_rejected_rows(
    df: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    """Return rows that match any rule, adding `rejection_reason` (all matched rules) and `rejection_timestamp`."""
    rejection_columns = {
        "rejection_reason": all_matches(rejection_rules),
        "rejection_timestamp": F.current_timestamp(),
    }
    return df.filter(any_of(rejection_rules.values())).withColumns(rejection_columns)


def publish_silver_and_quarantine(
    lake: Lake,
    name: str,
    valid: DataFrame,
    rejected: DataFrame,
    partition_by: str | None = None,
) -> list[DataFrame]:
    """Write `silver/<name>` and `quarantine/<name>`, and return both written tables."""
    return run_concurrently(
        lake.spark,
        lambda: lake.publish("silver", name, valid, partition_by),
        lambda: lake.publish("quarantine", name, rejected),
    )
