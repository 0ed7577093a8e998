"""The daily pipeline: ingest, sync, build Silver and Gold, run quality checks, and verify that the marts exist.

Ingestion, Silver and the large fact tables are incremental, and every Gold table is updated in a single
commit, so a failed run can be resumed by rerunning it against the same lake.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.functions.columns import union_all
from hazardlake.operators.checks import DataQualityError, TableChecks
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.rules import get_current_rules
from hazardlake.plans.gold import stars
from hazardlake.plans.gold.alerts import publish_alert_star
from hazardlake.plans.ingestion.configuration import sync_regions, sync_rules
from hazardlake.plans.ingestion.fire_loading import fire_loader
from hazardlake.plans.ingestion.fire_runs import (
    AlertCallback,
    ingest_fires,
    log_alarm,
    read_fire_inputs,
)
from hazardlake.plans.quality.integrity import run_suite
from hazardlake.plans.silver.feed_tables import merge_landed, merge_streamed
from hazardlake.plans.silver.feeds import FEEDS, POSITIONS, READINGS, UPDATES
from hazardlake.plans.silver.fires import merge_loaded_fires
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake

DIMENSION_KEYS = {
    "dim_region": "region_key",
    "dim_vessel": "vessel_key",
    "dim_station": "station_key",
    "dim_disaster_event": "disaster_key",
    "dim_alert_rule": "alert_rule_id",
}
FOREIGN_KEYS = {
    "fact_fire_detection": {"dim_region": "region_key"},
    "fact_alert_evaluation": {
        "dim_alert_rule": "alert_rule_id",
        "dim_station": "station_id",
    },
}
REPORTED_TABLES = (
    ("bronze", "fires"),
    ("silver", "fires"),
    ("quarantine", "fires"),
    *(("silver", feed.silver_name) for feed in FEEDS),
    *(("gold", name) for name in (*DIMENSION_KEYS, *FOREIGN_KEYS)),
)


def adopt_inputs(lake: Lake, data_dir: str) -> None:
    """Incrementally load the landed tables: fire rows into Bronze and feed messages into Silver."""
    run_concurrently(
        lake.spark,
        lambda: fire_loader(lake).adopt(
            read_input(lake.spark, data_dir, "fire_bronze")
        ),
        *(partial(merge_landed, lake, data_dir, feed) for feed in FEEDS),
    )


def merge_bronze_to_silver(lake: Lake) -> None:
    """Merge unprocessed Bronze batches from all sources into Silver and quarantine invalid rows."""
    feed_tasks = (partial(merge_streamed, lake, feed) for feed in FEEDS)
    run_concurrently(lake.spark, partial(merge_loaded_fires, lake), *feed_tasks)


def refresh_configuration(
    lake: Lake, data_dir: str, sync: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the current rules and regions, synced into the lake if `sync` is set, else from the static tables."""
    rule_log, regions = (
        read_input(lake.spark, data_dir, name)
        for name in ("alert_rule_log", "watch_region")
    )
    if not sync:
        return get_current_rules(rule_log), regions
    return sync_rules(lake, rule_log), sync_regions(lake, regions)


def build_gold(lake: Lake, rules: DataFrame, regions: DataFrame) -> None:
    """Update the dimension and fact tables from Silver, with the same result as a full rebuild."""
    fires = lake.table("silver", "fires")
    positions, readings, updates = (
        lake.table("silver", feed.silver_name)
        for feed in (POSITIONS, READINGS, UPDATES)
    )
    run_concurrently(
        lake.spark,
        lambda: stars.publish_fire_star(lake, fires, regions, unassigned_member=False),
        lambda: stars.publish_vessel_star(lake, positions),
        lambda: stars.publish_disaster_star(lake, updates.read(), regions),
        lambda: lake.publish(
            "gold", "dim_station", stars.build_station_dimension(readings.read())
        ),
        lambda: publish_alert_star(lake, readings, rules, regions),
    )


def check_gold(lake: Lake) -> None:
    """Validate the marts' primary and foreign keys. Results are saved even when a check fails the run."""
    read_gold = partial(lake.read, "gold")
    suite = [
        TableChecks(
            name,
            read_gold(name),
            {"key_not_null": F.isnull(key)},
            unique={"unique_key": [key]},
        )
        for name, key in DIMENSION_KEYS.items()
    ]
    for name, parents in FOREIGN_KEYS.items():
        foreign_keys = {
            f"in_{parent}": (key, read_gold(parent).select(key))
            for parent, key in parents.items()
        }
        suite.append(TableChecks(name, read_gold(name), foreign_keys=foreign_keys))
    failures = (
        run_suite(lake, "mart_test", suite).filter(F.col("status") == "fail").collect()
    )
    if failures:
        raise DataQualityError(
            "Failed tests: "
            + ", ".join(f"{row.table_name}.{row.test_name}" for row in failures)
        )


def refresh_gold(lake: Lake, rules: DataFrame, regions: DataFrame) -> None:
    """Build and validate the marts, then register them as SQL views."""
    build_gold(lake, rules, regions)
    check_gold(lake)
    lake.register_views("gold")


def count_table_rows(lake: Lake) -> DataFrame:
    """Return row counts for the pipeline's main tables. Raises if a table is missing."""
    return union_all(
        lake.read(layer, name).agg(
            F.lit(name if layer == "gold" else f"{layer}_{name}").alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, name in REPORTED_TABLES
    )


def daily_lakehouse_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY,
    alarm: AlertCallback = log_alarm,
    sync: bool = True,
) -> DataFrame:
    """Run the pipeline from ingestion to validated marts, register their SQL views, and return table row counts."""
    lake = Lake(spark, lake_dir)
    configuration, _ = run_concurrently(
        spark,
        partial(refresh_configuration, lake, data_dir, sync),
        partial(adopt_inputs, lake, data_dir),
    )
    ingest_fires(lake, *read_fire_inputs(spark, data_dir), secret, alarm)
    merge_bronze_to_silver(lake)
    refresh_gold(lake, *configuration)
    return count_table_rows(lake)
