"""Verify fire ingestion runs by reconciling their fetch reports with the rows loaded into Bronze."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import first_match
from hazardlake.sources.inputs import read_input

# Per-feed counters in a fetch report. These count files, not rows.
COUNTERS = ("written_count", "quarantined_count", "error_count")


def get_completed_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have a fetch report, with its counters summed across feeds."""

    def sum_counter(counter: str) -> Column:
        return F.aggregate(
            F.array_compact(F.col("outcomes")[counter]),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )

    return runs.filter(F.isnotnull("outcomes")).withColumns(
        {counter: sum_counter(counter) for counter in COUNTERS}
    )


def batch_counts(bronze: DataFrame) -> DataFrame:
    """Count the rows and distinct feeds per batch."""
    return bronze.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("data_id").alias("satellite_count"),
    )


def with_verification_result(reports: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add the Bronze counts, a `verdict` and a failure `reason` to reports with `batch_id` and counter columns."""
    written, quarantined, errors = map(F.col, COUNTERS)
    is_noop = (written == 0) & (quarantined == 0) & (errors == 0)
    failure_reason = first_match(
        {
            "not_clean": (errors > 0) | (quarantined > 0),
            "no_rows": F.col("row_count") == 0,
            "too_few_rows": F.col("row_count") < written,
        }
    )
    verdict = first_match(
        {"skipped": is_noop, "failed": failure_reason.isNotNull()}, otherwise="passed"
    )
    return (
        reports.join(batch_counts(bronze), "batch_id", "left")
        .fillna(0, ["row_count", "satellite_count"])
        .withColumns({"verdict": verdict, "reason": F.when(~is_noop, failure_reason)})
    )


def fire_load_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every completed run as passed, skipped or failed, and list the feeds that caused a failure."""
    runs = get_completed_runs(read_input(spark, data_dir, "ingest_runs"))
    failed_outcomes = F.filter(
        "outcomes",
        lambda feed: (feed["error_count"] > 0) | (feed["quarantined_count"] > 0),
    )
    bad_feeds = F.sort_array(
        F.array_distinct(F.array_compact(failed_outcomes["data_id"]))
    )
    return with_verification_result(
        runs, read_input(spark, data_dir, "fire_bronze")
    ).select(
        "batch_id",
        *COUNTERS,
        "row_count",
        "satellite_count",
        "verdict",
        "reason",
        bad_feeds.alias("bad_feeds")
    )
