"""Audits of the source API request logs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.functions.columns import all_matches, any_of, union_all
from hazardlake.functions.masking import SecretMasker
from hazardlake.functions.text import is_blank, iso_date
from hazardlake.functions.times import utc_day
from hazardlake.plans.ingestion.calls import is_successful
from hazardlake.plans.ingestion.object_keys import FIRE_SOURCE
from hazardlake.sources.inputs import read_input

# Maximum number of days that the fire API returns per request.
MAX_DAY_RANGE = 5

_LATENCY_PERCENTILES = (50, 95)


def find_invalid_requests(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the requests whose parameters are invalid for their API, with every rule they violate."""

    def find_violations(
        calls: DataFrame,
        table_name: str,
        id_column: str,
        api_rules: Mapping[str, Column],
    ) -> DataFrame:
        rules = {
            "blank_batch": is_blank("batch_id"),
            "blank_id": is_blank(id_column),
            **api_rules,
        }
        return calls.filter(any_of(rules.values())).select(
            F.lit(table_name).alias("table_name"),
            "response_id",
            all_matches(rules).alias("faults"),
        )

    is_area = F.col("endpoint") == "area"
    area_rules = {
        "bad_day_range": is_area
        & (F.isnull("day_range") | ~F.col("day_range").between(1, MAX_DAY_RANGE)),
        "bad_date": is_area & F.isnotnull("data_date") & iso_date("data_date").isNull(),
    }
    return find_violations(responses, "fire_responses", "data_id", area_rules).union(
        find_violations(
            pages, "json_pages", "series_id", {"bad_page": F.col("page_no") < 0}
        )
    )


def extract_diagnostic_texts(
    responses: DataFrame, pages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return all logged text that might contain request details, with its location in the logs."""

    def select_call_text(calls: DataFrame, origin: str, column: str) -> DataFrame:
        return calls.select(
            F.lit(origin),
            F.col("response_id").cast("string"),
            F.lit(0),
            F.lit(0),
            column,
        )

    errors = (
        runs.select(
            "batch_id", F.posexplode("outcomes.errors").alias("outcome", "errors")
        )
        .select("batch_id", "outcome", F.posexplode("errors").alias("error", "text"))
        .select(
            F.lit("run_error"),
            "batch_id",
            F.col("outcome") + 1,
            F.col("error") + 1,
            "text",
        )
    )
    text_dfs = [
        select_call_text(responses, "fire_url", "url"),
        select_call_text(pages, "page_url", "url"),
        select_call_text(pages, "page_body", "body"),
        errors,
    ]
    return union_all(
        df.toDF("origin", "row_key", "outcome_no", "error_no", "text")
        for df in text_dfs
    )


def redact_texts(texts: DataFrame, secret: str) -> DataFrame:
    """Return the rows containing the secret, replacing `text` with `redacted` and an `occurrences` count."""
    masker = SecretMasker(texts.sparkSession, secret)
    redacted = texts.withColumns(
        {"occurrences": masker.occurrences("text"), "redacted": masker.mask("text")}
    )
    return redacted.filter(F.col("occurrences") > 0).drop("text")


def fire_api() -> Column:
    """Return the `api` name under which `compute_api_health` reports a call to the fire source."""
    return F.concat(F.lit(f"{FIRE_SOURCE}/"), "endpoint")


def compute_api_health(calls: DataFrame) -> DataFrame:
    """Compute the error rate, latency and last success time per `api` and day.

    The percentiles are exact. They are computed from a histogram with one row per distinct latency, which
    avoids shuffling all of a busy day's requests into a single partition.
    """
    histogram = calls.groupBy(
        "api", utc_day("requested_at").alias("request_date"), "latency_ms"
    ).agg(
        F.count("*").alias("calls"),
        F.count("latency_ms").alias("timed"),
        F.count_if(~is_successful()).alias("errors"),
        F.max(F.when(is_successful(), F.col("requested_at"))).alias("success_at"),
    )
    day_window = Window.partitionBy("api", "request_date")
    histogram = histogram.withColumns(
        {
            "at_most": F.sum("timed").over(day_window.orderBy("latency_ms")),
            "all_timed": F.sum("timed").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("at_most") * 100 >= F.col("all_timed") * percent
        return F.min(F.when(reaches_percentile, F.col("latency_ms"))).alias(
            f"p{percent}_latency_ms"
        )

    total_latency = F.sum(F.col("latency_ms").cast("double") * F.col("timed"))
    daily_metrics = histogram.groupBy("api", "request_date").agg(
        F.sum("calls").alias("request_count"),
        F.sum("errors").alias("error_count"),
        (F.sum("errors") / F.sum("calls")).alias("error_rate"),
        F.try_divide(total_latency, F.sum("timed")).alias("mean_latency_ms"),
        *map(percentile, _LATENCY_PERCENTILES),
        F.max("success_at").alias("last_success_at"),
    )
    cumulative_window = Window.partitionBy("api").orderBy("request_date")
    return daily_metrics.withColumn(
        "last_success_at", F.max("last_success_at").over(cumulative_window)
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests made with parameters that the source APIs do not allow."""
    return find_invalid_requests(*_read_calls(spark, data_dir))


def secret_redaction(
    spark: SparkSession, data_dir: str, *, secret: str = SAMPLE_API_KEY
) -> DataFrame:
    """Return a redacted copy of each text in the request logs and run summaries that contains the API key."""
    texts = extract_diagnostic_texts(
        *_read_calls(spark, data_dir), read_input(spark, data_dir, "ingest_runs")
    )
    return redact_texts(texts, secret)


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency, error rate and last success time per source endpoint and day."""
    responses, pages = _read_calls(spark, data_dir)
    call_columns = ("requested_at", "http_status", "latency_ms")
    fire_calls = responses.select(fire_api().alias("api"), *call_columns)
    return compute_api_health(
        fire_calls.union(pages.select("source_system", *call_columns))
    )


def _read_calls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "fire_responses"), read_input(
        spark, data_dir, "json_pages"
    )
