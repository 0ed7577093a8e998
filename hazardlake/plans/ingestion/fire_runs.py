"""End-to-end fire ingestion: fetch, load and verify.

Failures are recorded as column values, so one failing feed never blocks another. Every step is safe
to retry after a crash: data that is already stored, loaded or logged is left unchanged.
"""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.functions.masking import SecretMasker
from hazardlake.functions.times import utc_day
from hazardlake.operators.lookups import broadcast_if_small
from hazardlake.plans.ingestion import landing
from hazardlake.plans.ingestion.calls import filter_availability_calls
from hazardlake.plans.ingestion.fire_landing import as_payloads, build_csv_objects
from hazardlake.plans.ingestion.fire_loading import fire_loader
from hazardlake.plans.ingestion.fire_payloads import LATE_AFTER_DAYS
from hazardlake.plans.ingestion.fire_planning import (
    clamp_backfill_days,
    filter_pending_runs,
    plan_targets,
    route_targets,
)
from hazardlake.plans.ingestion.fire_verdicts import COUNTERS, with_verification_result
from hazardlake.plans.ingestion.object_keys import (
    FIRE_SOURCE,
    RAW_PREFIX,
    batch_folder,
    new_batch_id,
)
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Called with a summary of the failed runs, after their valid files have been loaded.
AlertCallback = Callable[[str], object]

_MAX_FEEDS_IN_ALERT = 20


def log_alarm(message: str) -> None:
    log.error(message)


def fetch_fires(
    lake: Lake,
    runs: DataFrame,
    responses: DataFrame,
    listing: DataFrame | None,
    secret: str,
) -> DataFrame:
    """Store or quarantine the responses of the pending runs and return the outcome per run and feed.

    `listing` holds the `object_key` of files that were stored before this lake had a manifest. If it is None or
    cannot be read, nothing is fetched: every feed gets an error, logged in `audit/fire_listing_errors`, and the
    runs stay pending.
    """
    outcomes, runs, masker = (
        lake.table("audit", "fire_feed_outcomes"),
        filter_pending_runs(runs),
        SecretMasker(lake.spark, secret),
    )

    def read_logged_outcomes() -> DataFrame:
        return outcomes.read().join(runs, "batch_id", "semi")

    pending = runs
    if outcomes.exists():
        batches_with_feeds = (
            filter_availability_calls(responses).select("batch_id").distinct()
        )
        pending = runs.join(
            batches_with_feeds.subtract(outcomes.read().select("batch_id").distinct()),
            "batch_id",
        )
        if pending.isEmpty():
            return read_logged_outcomes()

    targets = (
        None
        if listing is None
        else _try_plan_targets(lake, pending, responses, listing, masker)
    )
    if targets is None:
        listing_errors = lake.table("audit", "fire_listing_errors").log(
            _listing_failure_outcomes(pending, responses, masker)
        )
        return (
            listing_errors.unionByName(read_logged_outcomes())
            if outcomes.exists()
            else listing_errors
        )
    lag_metrics = Observation()
    new_outcomes = aggregate_feed_outcomes(
        _land_targets(lake, targets, responses, masker), masker
    )
    outcomes.append(new_outcomes.observe(lag_metrics, F.max("lag_days").alias("days")))
    if (max_lag_days := lag_metrics.get["days"] or 0) > LATE_AFTER_DAYS:
        log.warning(
            "Fire feeds are up to %d days behind; see is_late in audit/fire_feed_outcomes",
            max_lag_days,
        )
    return read_logged_outcomes()


def aggregate_feed_outcomes(routed: DataFrame, masker: SecretMasker) -> DataFrame:
    """Aggregate routed targets per run and feed. A feed with quarantined files but no errors has status "ok"."""
    outcome = F.col("outcome")
    data_date = F.col("data_date")
    is_error = F.isnotnull("availability.reason") | (outcome == "error")
    with_error_messages = routed.withColumn(
        "_error", F.when(is_error, masker.mask(_error_message()))
    )

    def collect_descending(values: Column) -> Column:
        # Safe to collect: each group has at most MAX_BACKFILL_DAYS rows.
        return F.sort_array(F.collect_list(values), asc=False)

    return (
        with_error_messages.groupBy(
            "batch_id", "data_id", "min_date", "max_date", "lag_days"
        )
        .agg(
            collect_descending(data_date).alias("target_dates"),
            collect_descending(F.when(outcome == "skipped", data_date)).alias(
                "skipped_dates"
            ),
            F.count_if(outcome == "written").alias("written_count"),
            F.count_if(outcome == "quarantined").alias("quarantined_count"),
            F.count("_error").alias("error_count"),
            collect_descending(F.col("_error")).alias("errors"),
        )
        .withColumn("status", F.when(F.col("error_count") > 0, "error").otherwise("ok"))
        .withColumn("is_late", F.col("lag_days") > LATE_AFTER_DAYS)
    )


def summarise_batches(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per run, including runs without feeds, with its raw prefix and summed feed counters."""
    totals = outcomes.groupBy("batch_id").agg(
        F.count("*").alias("feed_count"),
        *(F.sum(counter).alias(counter) for counter in COUNTERS),
    )
    return (
        runs.select(
            "batch_id",
            utc_day("started_at").alias("ingest_date"),
            clamp_backfill_days().alias("backfill_days"),
        )
        .withColumn("raw_batch_prefix", batch_folder(RAW_PREFIX, F.lit(FIRE_SOURCE)))
        .join(totals, "batch_id", "left")
        .fillna(0, ["feed_count", *COUNTERS])
    )


def ingest_fires(
    lake: Lake,
    runs: DataFrame,
    responses: DataFrame,
    listing: DataFrame | None,
    secret: str,
    alarm: AlertCallback = log_alarm,
) -> DataFrame:
    """Fetch, load and verify all pending runs, and log a summary of each. A failed run keeps its valid files."""
    outcomes = fetch_fires(lake, runs, responses, listing, secret)
    files = landing.read_stored_data_files(lake, FIRE_SOURCE)
    loader = fire_loader(lake)
    loader.load(files)

    runs = filter_pending_runs(runs)
    batch_dates = files.join(runs, "batch_id", "semi").select(
        F.col("ingest_date").alias("_batch_date")
    )
    verified = with_verification_result(
        summarise_batches(runs, outcomes), loader.table.locate(near=batch_dates)
    )
    audit_columns = {
        "attempt_id": F.lit(new_batch_id(FIRE_SOURCE)),
        "verified_at": F.current_timestamp(),
    }
    failure_metrics = Observation()
    verified = verified.withColumns(audit_columns).observe(
        failure_metrics, F.count_if(F.col("verdict") == "failed").alias("runs")
    )
    summaries = lake.table("audit", "fire_run_summaries").log(verified)
    if failure_metrics.get["runs"]:
        alarm(
            f"Failed fire runs: {failure_metrics.get['runs']}, see audit/fire_run_summaries. {_format_failed_feeds(outcomes)}"
        )
    return summaries


def read_fire_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Read the runs, responses and raw listing (None if missing), in the order `ingest_fires` expects them."""
    runs = read_input(spark, data_dir, "ingest_runs")
    responses = read_input(spark, data_dir, "fire_responses")
    try:
        return runs, responses, read_input(spark, data_dir, "raw_objects")
    except AnalysisException:
        return runs, responses, None


def fire_fetch_and_validate(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY,
) -> DataFrame:
    """Run only the fetch step: skip stored dates, store valid files, quarantine invalid ones and report per feed."""
    outcomes = fetch_fires(
        Lake(spark, lake_dir), *read_fire_inputs(spark, data_dir), secret
    )
    return outcomes.select(
        "batch_id",
        "data_id",
        "status",
        "min_date",
        "max_date",
        "target_dates",
        "skipped_dates",
        *COUNTERS,
    )


def fire_ingest_batch(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY,
    alarm: AlertCallback = log_alarm,
) -> DataFrame:
    """Run the full fire ingestion for every pending run and return each run's verification result."""
    summaries = ingest_fires(
        Lake(spark, lake_dir), *read_fire_inputs(spark, data_dir), secret, alarm
    )
    return summaries.select(
        "batch_id",
        "ingest_date",
        "feed_count",
        *COUNTERS,
        "row_count",
        "satellite_count",
        "verdict",
    )


def _try_plan_targets(
    lake: Lake,
    runs: DataFrame,
    responses: DataFrame,
    listing: DataFrame,
    masker: SecretMasker,
) -> DataFrame | None:
    """Plan the runs' targets, or return None if planning fails because the listing is unreadable."""
    listed_keys = listing.select("object_key")
    # Exclude files written by an interrupted attempt at these same runs, so a retry does not skip their dates.
    manifest_keys = (
        landing.read_stored_data_files(lake, FIRE_SOURCE)
        .join(runs, "batch_id", "anti")
        .select("object_key")
    )
    try:
        return plan_targets(
            runs, responses, listed_keys.union(manifest_keys), masker.sample("body")
        )
    except (PySparkException, Py4JJavaError):
        if _is_readable(listed_keys):
            raise
        return None


def _is_readable(df: DataFrame) -> bool:
    try:
        df.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError):
        return False
    return True


def _listing_failure_outcomes(
    runs: DataFrame, responses: DataFrame, masker: SecretMasker
) -> DataFrame:
    """Build outcomes for an unreadable listing. Each feed gets its availability error, if any, or a listing error."""
    targets = plan_targets(
        runs,
        filter_availability_calls(responses),
        runs.limit(0).select(F.lit("").alias("object_key")),
    )
    outcomes = aggregate_feed_outcomes(
        targets.withColumn("outcome", F.lit(None).cast("string")), masker
    )
    errors = F.when(F.col("error_count") > 0, F.col("errors")).otherwise(
        F.lit(["the raw listing cannot be read"])
    )
    return outcomes.withColumns(
        {
            "errors": errors,
            "error_count": F.lit(1).cast("bigint"),
            "status": F.lit("error"),
        }
    )


def _land_targets(
    lake: Lake, targets: DataFrame, responses: DataFrame, masker: SecretMasker
) -> DataFrame:
    """Route and write the targets, rerouting after a failed write so that a later run can write that date.

    Validation results are broadcast to avoid shuffling the bodies, unless there are too many files. Quarantine
    records are built from the validation results alone.
    """
    while True:
        routed = checkpoint(route_targets(targets))
        valid_calls = routed.filter(F.col("outcome") == "written").select(
            "area.response_id", "area.row_count"
        )
        invalid_calls = routed.filter(F.col("outcome") == "quarantined").select(
            "batch_id",
            "data_id",
            F.col("data_date").cast("string"),
            "area.*",
            "area.rejection.*",
        )
        csv_objects = build_csv_objects(
            responses.join(broadcast_if_small(valid_calls), "response_id")
        )
        quarantine_objects = landing.build_quarantine_objects(
            as_payloads(invalid_calls), masker
        )
        write_results, failures = landing.store_objects(
            lake, FIRE_SOURCE, csv_objects.unionByName(quarantine_objects)
        )
        if not failures:
            return routed
        failed_writes = write_results.filter(F.isnotnull("write_error")).select(
            "response_id", F.col("write_error").alias("_new")
        )
        updated_targets = targets.join(
            failed_writes, F.col("area.response_id") == F.col("response_id"), "left"
        )
        updated_targets = updated_targets.withColumn(
            "write_error", F.coalesce("write_error", "_new")
        )
        targets = checkpoint(updated_targets.select(*targets.columns))


def _error_message() -> Column:
    def format_call_error(call: Column) -> Column:
        status = F.coalesce(
            F.concat(F.lit("HTTP "), call["http_status"].cast("string")),
            F.lit("no reply"),
        )
        validation_error = F.format_string("bad reply (%s)", call["reason"])
        cause = F.when(call["reason"] == "unanswered", status).otherwise(
            validation_error
        )
        return F.concat(cause, F.lit(" from "), call["url"])

    target_error = F.coalesce(
        F.concat(F.lit("write failed: "), "write_error"),
        format_call_error(F.col("area")),
        F.lit("no call was made"),
    )
    return F.when(
        F.isnotnull("availability.reason"),
        F.concat(F.lit("availability: "), format_call_error(F.col("availability"))),
    ).otherwise(F.concat_ws(": ", F.col("data_date").cast("string"), target_error))


def _format_failed_feeds(outcomes: DataFrame) -> str:
    failed_feeds = (
        outcomes.filter(F.col("error_count") + F.col("quarantined_count") > 0)
        .select("data_id")
        .distinct()
    )
    feed_ids = [
        row["data_id"]
        for row in failed_feeds.orderBy("data_id").take(_MAX_FEEDS_IN_ALERT + 1)
    ]
    suffix = (
        " and more in audit/fire_feed_outcomes"
        if feed_ids[_MAX_FEEDS_IN_ALERT:]
        else ""
    )
    return f"Bad feeds: {', '.join(feed_ids[:_MAX_FEEDS_IN_ALERT]) or 'none'}{suffix}"
