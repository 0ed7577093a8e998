"""Sync watch regions and alert rules from the operational database to the lakehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import finite_or_null
from hazardlake.operators.portions import split_by_range
from hazardlake.operators.rules import get_current_rules
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.tables import WriterOffset

_CURSOR = "cursor"


def sync_regions(lake: Lake, regions: DataFrame) -> DataFrame:
    """Fully refresh the watch regions, since the source has no change cursor."""
    return lake.publish("config", "watch_region", regions)


def get_rule_cursor(lake: Lake) -> int | None:
    """Return the highest `row_version` synced so far."""
    return lake.table("config", "alert_rule").progress(_CURSOR)


def sync_rules(lake: Lake, rule_log: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes after the saved cursor and return the current rules.

    `rule_log` may come from any reader, including JDBC: the cursor is pushed down as a filter. The new
    cursor is stored as the writer offset of the commit that holds the new rows, so both update atomically.
    """
    table = lake.table("config", "alert_rule")
    cursor = get_rule_cursor(lake)
    new_changes = (
        rule_log if cursor is None else rule_log.filter(F.col("row_version") > cursor)
    )
    max_version = new_changes.agg(F.max("row_version")).first()[0]
    if max_version is not None:
        # Set an upper bound, since the source may receive new changes during the read.
        increment = new_changes.filter(F.col("row_version") <= max_version)
        versions = table.read().unionByName(increment) if table.exists() else increment
        table.replace(get_current_rules(versions), WriterOffset(_CURSOR, max_version))
    elif not table.exists():
        table.replace(new_changes.limit(0))
    return table.read()


def config_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, steps: int = 3
) -> DataFrame:
    """Sync the configuration in `steps` batches of similar size and return the rules joined to their regions."""
    lake = Lake(spark, lake_dir)
    rule_log = read_input(spark, data_dir, "alert_rule_log")
    regions = sync_regions(lake, read_input(spark, data_dir, "watch_region"))
    for batch in split_by_range(rule_log, F.col("row_version"), steps):
        rules = sync_rules(lake, batch)
    return rules.join(
        regions.select("region_id", "region_name"), "region_id", "left"
    ).select(
        "alert_rule_id",
        "row_version",
        "changed_at",
        "region_id",
        "region_name",
        "station_id",
        "metric",
        finite_or_null("threshold").alias("threshold"),
        "direction",
        "active",
    )
