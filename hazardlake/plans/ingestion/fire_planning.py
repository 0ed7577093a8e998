"""Plan the dates a run should fetch for each feed and determine the outcome of each date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import (
    ColumnLike,
    first_match,
    with_columns_evaluated_once,
)
from hazardlake.functions.text import ISO_DATE_PATTERN, iso_date
from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.lookups import broadcast_if_small, skew_safe
from hazardlake.plans.ingestion.calls import filter_area_calls, get_last_attempts
from hazardlake.plans.ingestion.fire_payloads import (
    area_error_message,
    judge_areas,
    validate_availability,
    lag_days,
)
from hazardlake.plans.ingestion.object_keys import feed_token, is_fire_file
from hazardlake.sources.inputs import read_input
from hazardlake.sources.scratch import checkpoint

MAX_BACKFILL_DAYS = 7

_FEED_DATE_KEY = ["feed_token", "data_date"]


def filter_pending_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose calls have not been processed yet."""
    return runs.filter(F.isnull("outcomes"))


def clamp_backfill_days(days: ColumnLike = "backfill_days") -> Column:
    """Clamp a run's backfill days to the range the source allows, treating null as zero."""
    return F.least(F.greatest(days, F.lit(0)), F.lit(MAX_BACKFILL_DAYS))


def target_dates(
    min_date: ColumnLike, max_date: ColumnLike, backfill_days: ColumnLike
) -> Column:
    """Return the dates to request from a feed, newest first.

    The range ends at the feed's `max_date`, not today. A daily run fetches only that date; a backfill
    includes earlier dates, but none before `min_date`.
    """
    days = clamp_backfill_days(backfill_days)
    count = F.when(days == 0, 1).otherwise(
        F.least(days, F.datediff(max_date, min_date) + 1)
    )
    dates = F.transform(
        F.sequence(F.lit(0), count - 1), lambda offset: F.date_sub(max_date, offset)
    )
    return F.when(F.isnotnull(max_date) & (count > 0), dates).otherwise(
        F.array().cast("array<date>")
    )


def filter_fire_files(listing: DataFrame) -> DataFrame:
    """Filter the listing to fire data files, parsing `feed_token` and `data_date` from the file name."""
    file_name = F.substring_index("object_key", "/", -1)
    pattern = rf"(?s)\A(.+)_({ISO_DATE_PATTERN})\.csv\z"
    parsed = with_columns_evaluated_once(
        listing.filter(is_fire_file()),
        feed_token=F.regexp_extract(file_name, pattern, 1),
        data_date=iso_date(F.regexp_extract(file_name, pattern, 2)),
    )
    return parsed.filter(F.isnotnull("data_date"))


def mark_stored(dates: DataFrame, listing: DataFrame) -> DataFrame:
    """Add `feed_token` and `is_stored` to a DataFrame with `data_id` and `data_date` columns."""
    stored = (
        filter_fire_files(listing)
        .select(*_FEED_DATE_KEY)
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    joined = dates.withColumn("feed_token", feed_token()).join(
        skew_safe(stored), _FEED_DATE_KEY, "left"
    )
    return joined.fillna({"is_stored": False})


def plan_backfill(
    responses: DataFrame, listing: DataFrame, days: int = MAX_BACKFILL_DAYS
) -> DataFrame:
    """Return the backfill action for each of the `days` dates ending at each feed's latest known `max_date`."""
    if not 1 <= days <= MAX_BACKFILL_DAYS:
        raise ValueError(f"A backfill covers 1 to {MAX_BACKFILL_DAYS} days")
    valid_calls = validate_availability(responses).filter(F.isnull("reason"))
    dates = (
        greatest_per_key(valid_calls, ["data_id"], ["response_id"])
        .withColumn("days_back", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("data_date", F.date_sub("max_date", "days_back"))
    )
    action = first_match(
        {
            "outside_window": F.col("data_date") < F.col("min_date"),
            "stored": F.col("is_stored"),
        },
        otherwise="fetch",
    )
    return mark_stored(dates, listing).select(
        "data_id", "data_date", "days_back", action.alias("action")
    )


def plan_targets(
    runs: DataFrame,
    responses: DataFrame,
    listing: DataFrame,
    sample: Column | None = None,
) -> DataFrame:
    """Return one row per run, feed and target date, with validation results for its `availability` and `area` calls.

    A feed without targets keeps one row with a null `data_date`. Only a target's last call is validated,
    and only if the date is not already stored. Bodies are dropped, except for a `sample` of invalid ones.
    """
    call_columns = ["response_id", "url", "http_status", "reason"]
    request_key = ["batch_id", "data_id", "data_date"]
    calls = responses.join(
        broadcast_if_small(runs.select("batch_id", "started_at", "backfill_days")),
        "batch_id",
    )
    feed_dates = get_last_attempts(validate_availability(calls)).select(
        *("batch_id", "started_at", "data_id", "min_date", "max_date"),
        lag_days().alias("lag_days"),
        F.struct(*call_columns).alias("availability"),
        F.explode_outer(target_dates("min_date", "max_date", "backfill_days")).alias(
            "data_date"
        ),
    )
    last_area_calls = (
        filter_area_calls(calls)
        .withColumn("data_date", iso_date("data_date"))
        .groupBy(request_key)
        .agg(F.max("response_id").alias("response_id"))
    )
    targets = checkpoint(
        mark_stored(feed_dates, listing).join(last_area_calls, request_key, "left")
    )

    ids_to_validate = broadcast_if_small(
        targets.filter(~F.col("is_stored")).select("response_id")
    )
    rejection = F.struct(
        area_error_message().alias("error_message"),
        F.lit(sample).cast("string").alias("sample"),
    )
    result = F.struct(
        *call_columns,
        "requested_at",
        "row_count",
        F.when(F.isnotnull("reason"), rejection).alias("rejection"),
    )
    area_results = judge_areas(
        responses.join(ids_to_validate, "response_id", "semi")
    ).select("response_id", result.alias("area"))
    planned = targets.join(area_results, "response_id", "left").drop("response_id")
    return checkpoint(planned.withColumn("write_error", F.lit(None).cast("string")))


def route_targets(targets: DataFrame) -> DataFrame:
    """Add each planned target's `outcome`, as if runs and feeds were processed sequentially.

    An earlier target affects a later one only by writing the same feed and date first.
    Finding the first writable target per feed and date is therefore enough to route all runs
    at once.
    """
    sort_key = F.struct("started_at", "batch_id", "data_id")
    has_failed = (
        F.isnull("area")
        | F.col("area.reason").eqNullSafe("unanswered")
        | F.isnotnull("write_error")
    )
    writable = targets.filter(~has_failed & (F.col("area.row_count") > 0))
    first_writers = writable.groupBy(*_FEED_DATE_KEY).agg(
        F.min(sort_key).alias("_first_writer")
    )
    outcome = first_match(
        {
            "skipped": F.col("is_stored") | (F.col("_first_writer") < sort_key),
            "error": has_failed,
            "quarantined": F.isnotnull("area.reason"),
            "empty": F.col("area.row_count") == 0,
        },
        otherwise="written",
    )
    routed = targets.join(skew_safe(first_writers), _FEED_DATE_KEY, "left")
    return routed.withColumn("outcome", F.when(F.isnotnull("data_date"), outcome)).drop(
        "_first_writer"
    )


def raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data dates in the raw store for each feed, across all ingest dates and batches."""
    return (
        filter_fire_files(read_input(spark, data_dir, "raw_objects"))
        .groupBy(*_FEED_DATE_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("written_at").alias("first_written_at"),
            F.max(F.struct("written_at", "object_key"))["object_key"].alias(
                "latest_key"
            ),
        )
    )


def fire_backfill_plan(
    spark: SparkSession, data_dir: str, *, days: int = MAX_BACKFILL_DAYS
) -> DataFrame:
    """Plan a backfill for every feed, listing the dates to fetch and why the others are skipped."""
    responses = read_input(spark, data_dir, "fire_responses")
    return plan_backfill(responses, read_input(spark, data_dir, "raw_objects"), days)


def payload_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the outcome of every target date in the pending runs, without writing anything."""
    targets = plan_targets(
        filter_pending_runs(read_input(spark, data_dir, "ingest_runs")),
        read_input(spark, data_dir, "fire_responses"),
        read_input(spark, data_dir, "raw_objects"),
    )
    row_count = F.when(
        F.col("outcome") == "written", F.col("area.row_count")
    ).otherwise(0)
    routed = route_targets(targets).filter(F.isnotnull("data_date"))
    return routed.select(
        "batch_id", "data_id", "data_date", "outcome", row_count.alias("row_count")
    )
