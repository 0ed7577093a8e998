"""Audits of the data that fire ingestion runs load into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import first_match, is_true, zero_if_null
from hazardlake.functions.text import number
from hazardlake.operators.dedup import find_duplicate_keys
from hazardlake.operators.lookups import skew_safe
from hazardlake.plans.ingestion.fire_verdicts import (
    get_completed_runs,
    with_verification_result,
)
from hazardlake.plans.ingestion.object_keys import is_fire_file
from hazardlake.plans.silver.fires import DETECTION_KEY, get_valid_detections
from hazardlake.sources.inputs import read_input


def reconcile_files(listing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare declared and loaded row counts for each fire file found in either the listing or Bronze."""
    declared_count = F.col("metadata")["row_count"]
    expected_count = F.when(
        declared_count.rlike(r"\A[0-9]{1,18}\z"), declared_count.try_cast("bigint")
    )
    listed_files = listing.filter(is_fire_file()).select(
        "object_key",
        expected_count.alias("expected_rows"),
        F.lit(True).alias("is_listed"),
    )
    loaded_counts = bronze.groupBy(F.col("_source_file").alias("object_key")).agg(
        F.count("*").alias("bronze_rows")
    )
    status = first_match(
        {
            "unlisted": F.isnull("is_listed"),
            "not_loaded": F.isnull("bronze_rows"),
            "no_count": F.isnull("expected_rows"),
            "short": F.col("bronze_rows") < F.col("expected_rows"),
            "excess": F.col("bronze_rows") > F.col("expected_rows"),
        },
        otherwise="match",
    )
    joined = listed_files.join(loaded_counts, "object_key", "full")
    return joined.select(
        "object_key",
        "expected_rows",
        zero_if_null("bronze_rows"),
        status.alias("status"),
    )


def count_rows_per_feed_and_batch(bronze: DataFrame) -> DataFrame:
    """Count the rows and files loaded per feed and batch, and flag each feed's latest batch."""
    batches = bronze.groupBy("data_id", "_batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("_source_file").alias("file_count"),
        F.max("_ingested_at").alias("ingested_at"),
    )
    sort_key = F.struct("ingested_at", "_batch_id")
    latest_batches = batches.groupBy("data_id").agg(F.max(sort_key).alias("latest"))
    is_latest = (sort_key == F.col("latest")).alias("is_latest")
    return batches.join(skew_safe(latest_batches), "data_id").select(
        *batches.columns, is_latest
    )


def find_duplicate_detections(bronze: DataFrame) -> DataFrame:
    """Find duplicate detections in Bronze and flag those with conflicting fire radiative power values."""
    power = F.col("power")
    is_partially_null = F.count(power).between(1, F.count("*") - 1)
    return find_duplicate_keys(
        get_valid_detections(bronze).withColumn("power", number("frp")),
        ["data_id", *DETECTION_KEY[:-1]],
        F.count_distinct("_batch_id").alias("batch_count"),
        F.count_distinct("_source_file").alias("file_count"),
        (is_partially_null | is_true(F.min(power) < F.max(power))).alias(
            "power_differs"
        ),
    )


def get_run_statuses(runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add the verification result and a `status` (running, failed or success) to the runs from `get_completed_runs`."""
    status = first_match(
        {"running": F.isnull("finished_at"), "failed": F.col("verdict") == "failed"},
        otherwise="success",
    )
    return with_verification_result(get_completed_runs(runs), bronze).withColumn(
        "status", status
    )


def summarise_feed_status(runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each feed's run count, failure count, latest run status and last success time."""
    feed_ids = F.array_distinct(F.array_compact("outcomes.data_id"))
    feed_runs = get_run_statuses(runs, bronze).withColumn(
        "data_id", F.explode(feed_ids)
    )
    latest_run = F.max(F.struct("started_at", "batch_id", "status"))
    return feed_runs.groupBy("data_id").agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        latest_run["batch_id"].alias("latest_batch_id"),
        latest_run["status"].alias("latest_status"),
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias(
            "last_success_at"
        ),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-file row counts between the raw store and Bronze to detect lost or duplicated rows."""
    return reconcile_files(
        read_input(spark, data_dir, "raw_objects"),
        read_input(spark, data_dir, "fire_bronze"),
    )


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each batch ingested per feed, and flag each feed's latest batch."""
    return count_rows_per_feed_and_batch(read_input(spark, data_dir, "fire_bronze"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate fire detections in Bronze."""
    return find_duplicate_detections(read_input(spark, data_dir, "fire_bronze"))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's latest run status and last success time."""
    return summarise_feed_status(
        read_input(spark, data_dir, "ingest_runs"),
        read_input(spark, data_dir, "fire_bronze"),
    )
