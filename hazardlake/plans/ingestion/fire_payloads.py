"""File-level validation of the fire source's CSV responses. Field values are validated in Silver.

Every check is a projection over the call log, so validation never shuffles response bodies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions import csv_text
from hazardlake.functions.columns import first_match, with_columns_evaluated_once
from hazardlake.functions.text import iso_date
from hazardlake.functions.times import utc_day
from hazardlake.plans.ingestion.calls import (
    filter_area_calls,
    filter_availability_calls,
    is_successful,
    get_last_attempts,
)
from hazardlake.sources.inputs import FIRE_COLUMNS, read_input

# Source limits and the expected header of an availability response.
MAX_BODY_BYTES = 20 * 1024 * 1024
LATE_AFTER_DAYS = 3
AVAILABILITY_COLUMNS = ("data_id", "min_date", "max_date")


def validate_availability(responses: DataFrame) -> DataFrame:
    """Return the availability calls with `min_date` and `max_date` if valid, or a rejection `reason` otherwise."""
    text = csv_text.decode_body("body")
    calls = with_columns_evaluated_once(
        filter_availability_calls(responses),
        _records=F.when(
            is_successful() & F.is_valid_utf8(text), csv_text.split_records(text)
        ),
    )
    calls = with_columns_evaluated_once(
        calls,
        _header=csv_text.fields(F.get("_records", 0)),
        _row=csv_text.fields(F.get("_records", 1)),
    )
    date_range = {
        "min_date": iso_date(F.get("_row", 1)),
        "max_date": iso_date(F.get("_row", 2)),
    }
    reason = first_match(
        {
            "unanswered": ~is_successful(),
            "encoding": F.isnull("_records"),
            "header": ~F.col("_header").eqNullSafe(
                _column_names_literal(AVAILABILITY_COLUMNS)
            ),
            "missing_row": ~F.array_size("_row").eqNullSafe(len(AVAILABILITY_COLUMNS)),
            "extra_row": F.array_size("_records") > 2,
            "id_mismatch": F.get("_row", 0) != F.col("data_id"),
            "bad_date": date_range["min_date"].isNull()
            | date_range["max_date"].isNull(),
        }
    )
    date_columns = [
        F.when(F.isnull("reason"), bound).alias(name)
        for name, bound in date_range.items()
    ]
    return with_columns_evaluated_once(calls, reason=reason).select(
        *responses.columns, "reason", *date_columns
    )


def judge_areas(responses: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Validate the area calls with `validate_bodies`. Unsuccessful calls get the `reason` "unanswered"."""
    return validate_bodies(
        filter_area_calls(responses), max_bytes, unanswered=~is_successful()
    )


def validate_bodies(
    files: DataFrame, max_bytes: int = MAX_BODY_BYTES, **prechecks: Column
) -> DataFrame:
    """Add a `row_count` for each valid `body` and a rejection `reason` for each invalid one.

    For "row_width", `bad_row` and `bad_field_count` describe the first malformed record; the header is row 1.
    """
    text = csv_text.decode_body("body")
    expected_field_count = len(FIRE_COLUMNS)
    unreadable_reason = first_match(
        {
            **prechecks,
            "too_large": F.octet_length("body") > max_bytes,
            "empty": text == "",
            "encoding": ~F.is_valid_utf8(text),
            "header": csv_text.fields(csv_text.first_record(text))
            != _column_names_literal(FIRE_COLUMNS),
        }
    )
    calls = with_columns_evaluated_once(files, _unreadable=unreadable_reason)
    field_counts = F.when(
        F.isnull("_unreadable"),
        F.transform(csv_text.split_records(text), csv_text.field_count),
    )
    calls = with_columns_evaluated_once(calls, _widths=field_counts)
    calls = with_columns_evaluated_once(
        calls, bad_field_count=F.get(F.array_remove("_widths", expected_field_count), 0)
    )
    has_malformed_row = F.isnotnull("bad_field_count")
    return calls.select(
        *files.columns,
        F.coalesce("_unreadable", F.when(has_malformed_row, "row_width")).alias(
            "reason"
        ),
        F.when(~has_malformed_row, F.array_size("_widths") - 1)
        .cast("bigint")
        .alias("row_count"),
        F.array_position("_widths", F.col("bad_field_count")).alias("bad_row"),
        "bad_field_count",
    )


def area_error_message() -> Column:
    """Build a human-readable error message for the rejection `reason` from `judge_areas`."""
    reason = F.col("reason")
    row_width_message = F.format_string(
        f"Row %d has %d fields, not {len(FIRE_COLUMNS)}", "bad_row", "bad_field_count"
    )
    return (
        F.when(
            reason == "too_large",
            F.format_string("The body is too large: %d bytes", F.octet_length("body")),
        )
        .when(reason == "empty", "The body is empty")
        .when(reason == "encoding", "The body is not valid UTF-8")
        .when(reason == "header", "The header is not the expected one")
        .when(reason == "row_width", row_width_message)
    )


def lag_days() -> Column:
    """Return the number of days between a feed's latest data date and its availability request."""
    return F.datediff(utc_day("requested_at"), "max_date")


def detect_header_drift(responses: DataFrame) -> DataFrame:
    """Return each unexpected header in the readable bodies, with its schema diff and first and last seen times."""
    text = csv_text.decode_body("body")
    expected = _column_names_literal(FIRE_COLUMNS)
    header_record = F.when(
        F.is_valid_utf8(text) & (text != ""), csv_text.first_record(text)
    )
    calls = with_columns_evaluated_once(
        filter_area_calls(responses).filter(is_successful()), header=header_record
    )
    drifted = with_columns_evaluated_once(
        calls, header=csv_text.fields("header")
    ).filter(F.col("header") != expected)
    header_stats = drifted.groupBy("header").agg(
        F.count("*").alias("file_count"),
        F.count_distinct("data_id").alias("feed_count"),
        F.min("requested_at").alias("first_seen_at"),
        F.max("requested_at").alias("last_seen_at"),
    )
    missing = F.array_except(expected, "header")
    added = F.array_except("header", expected)
    drift_type = first_match(
        {
            "unrelated": F.array_size(missing) == len(FIRE_COLUMNS),
            "reordered": F.array_size(missing) + F.array_size(added) == 0,
        },
        otherwise="changed",
    )
    return header_stats.select(
        "header",
        F.sort_array(missing).alias("missing_columns"),
        F.sort_array(added).alias("added_columns"),
        drift_type.alias("drift"),
        *header_stats.columns[1:],
    )


def availability_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every availability response into the feed's date range or a rejection reason."""
    validated = validate_availability(read_input(spark, data_dir, "fire_responses"))
    return validated.select("response_id", "data_id", "reason", "min_date", "max_date")


def structural_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count or first validation error of every successfully fetched fire CSV."""
    validated = judge_areas(
        read_input(spark, data_dir, "fire_responses").filter(is_successful())
    )
    return validated.select(
        "response_id", "reason", "row_count", "bad_row", "bad_field_count"
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how and when the fire source's header drifted from the Bronze schema."""
    return detect_header_drift(read_input(spark, data_dir, "fire_responses"))


def source_lag(
    spark: SparkSession, data_dir: str, *, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Report the lag per run and feed. A late feed is a warning, never a failure."""
    availability = get_last_attempts(
        validate_availability(read_input(spark, data_dir, "fire_responses"))
    )
    return availability.filter(F.isnull("reason")).select(
        "batch_id",
        "data_id",
        "max_date",
        lag_days().alias("lag_days"),
        (lag_days() > late_after_days).alias("is_late"),
    )


def _column_names_literal(columns: tuple[str, ...]) -> Column:
    return F.lit(list(columns))
