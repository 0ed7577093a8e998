"""Shared helpers for HTTP call logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.operators.dedup import greatest_per_key

HTTP_OK = 200


def is_successful() -> Column:
    """Return whether the call succeeded; false if there was no response."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def filter_area_calls(responses: DataFrame) -> DataFrame:
    """Return the calls that request one feed's detections for a single date."""
    return responses.filter(F.col("endpoint") == "area")


def filter_availability_calls(responses: DataFrame) -> DataFrame:
    """Return the calls that request a feed's available dates."""
    return responses.filter(F.col("endpoint") == "availability")


def get_last_attempts(calls: DataFrame) -> DataFrame:
    """Return the last attempt of each request to the fire source within a run."""
    request_key = [
        "batch_id",
        "endpoint",
        "data_id",
        F.when(F.col("endpoint") == "area", F.col("data_date")),
    ]
    return greatest_per_key(calls, request_key, ["response_id"])
