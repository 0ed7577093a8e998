"""Conform both statistics sources to one schema, with one value per series, country and period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import with_columns_evaluated_once
from hazardlake.functions.text import iso_date, number
from hazardlake.plans.ingestion.pages import (
    COUNTRY_INDICATORS,
    ECONOMIC_SERIES,
    parse_page_records,
)
from hazardlake.plans.silver.validity import (
    publish_silver_and_quarantine,
    get_rejected_rows,
    get_valid_rows,
)
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake

SERIES_KEY = ("source_system", "series_id", "country_id", "period")


def observations(pages: DataFrame) -> DataFrame:
    """Parse valid pages into records with a typed `period` and `value`. The sentinel "." becomes null."""
    series = (
        parse_page_records(pages, ECONOMIC_SERIES)
        .withColumns({"country_id": F.lit(""), "value": number("value")})
        .withColumnRenamed("date", "period_text")
    )
    indicators = parse_page_records(pages, COUNTRY_INDICATORS).withColumn(
        "period_text", F.concat("year", F.lit("-01-01"))
    )
    return with_columns_evaluated_once(
        series.unionByName(indicators.select(*series.columns)),
        period=iso_date("period_text"),
    )


def period_rejection_rules() -> dict[str, Column]:
    return {"bad_period": F.isnull("period")}


def get_latest_values(records: DataFrame) -> DataFrame:
    """Return the most recently fetched value per key, even if null, and the number of versions fetched."""
    latest = F.max(
        F.struct("requested_at", "response_id", "record_no", "value", "batch_id")
    )
    return (
        get_valid_rows(records, period_rejection_rules())
        .groupBy(*SERIES_KEY)
        .agg(
            latest["value"].alias("value"),
            latest["batch_id"].alias("_batch_id"),
            F.count("*").alias("version_count"),
        )
    )


def silver_series(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage statistics, keeping the latest revision per series and period and quarantining invalid periods."""
    records = observations(read_input(spark, data_dir, "json_pages"))
    rejected = get_rejected_rows(records, period_rejection_rules())
    return publish_silver_and_quarantine(
        Lake(spark, lake_dir), "series", get_latest_values(records), rejected
    )[0]
