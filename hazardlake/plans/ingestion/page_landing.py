"""Land JSON pages as files: one NDJSON object per valid page, one quarantine record per invalid page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import (
    ColumnLike,
    as_column,
    with_columns_evaluated_once,
)
from hazardlake.functions.json_lines import array_to_json_lines
from hazardlake.functions.text import is_blank, sanitize_token
from hazardlake.functions.times import utc_day
from hazardlake.plans.ingestion import landing
from hazardlake.plans.ingestion.calls import is_successful
from hazardlake.plans.ingestion.object_keys import paged_name, raw_key
from hazardlake.plans.ingestion.pages import validate_pages
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake

_ARCHIVE = "page_archive"


def build_page_payloads(pages: DataFrame) -> DataFrame:
    """Add the landing payload columns to successfully fetched pages and validate them."""
    return validate_pages(_with_payload_columns(pages))


def with_ndjson_object(payloads: DataFrame, stem: Column) -> DataFrame:
    """Add each valid page's raw object columns. Records keep their original text; an empty page gives an empty file."""
    with_counts = payloads.withColumn(
        "record_count", F.array_size("records").cast("bigint")
    )
    default_metadata = {**landing.payload_metadata(), "record_count": "record_count"}
    return with_counts.withColumns(
        {
            "object_key": raw_key(stem, "ndjson"),
            "metadata": landing.build_metadata(
                default_metadata, F.col("extra_metadata")
            ),
            "content": array_to_json_lines(
                F.when(F.isnull("error_message"), F.col("body")), "records"
            ).cast("binary"),
        }
    )


def ndjson_lines(content: ColumnLike) -> Column:
    return F.array_remove(F.split(as_column(content).cast("string"), "\n"), "")


def build_page_manifest(pages: DataFrame) -> DataFrame:
    """Return the key, record count and metadata of each successfully fetched page's raw or quarantine object."""
    objects = with_ndjson_object(
        build_page_payloads(pages.filter(_has_valid_key_parts())),
        paged_name("name", "page_no"),
    )
    is_valid = F.isnull("error_message")
    return objects.select(
        "response_id",
        F.when(is_valid, F.col("object_key"))
        .otherwise(landing.rejection_key())
        .alias("object_key"),
        "record_count",
        F.when(is_valid, F.col("metadata"))
        .otherwise(landing.rejection_metadata())
        .alias("metadata"),
    )


def archive_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Store the first valid response for each series, batch and page number; return the manifest."""
    stem = paged_name("name", "page_no")

    def build_objects(df: DataFrame) -> DataFrame:
        valid_pages = validate_pages(df).filter(F.isnull("error_message"))
        return with_ndjson_object(valid_pages, stem).select(*landing.OBJECT_COLUMNS)

    responses = _with_payload_columns(pages.filter(_has_valid_key_parts()))
    landing.store_objects_or_raise(
        lake,
        _ARCHIVE,
        landing.select_first_per_key(
            lake, _ARCHIVE, responses, raw_key(stem, "ndjson"), build_objects
        ),
    )
    return landing.read_stored_data_files(lake, _ARCHIVE)


def raw_manifest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the table of sanitized object keys, record counts and metadata for the JSON pages."""
    manifest = build_page_manifest(read_input(spark, data_dir, "json_pages"))
    entries = F.transform(
        F.map_entries("metadata"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    published = Lake(spark, lake_dir).publish("manifest", "page_keys", manifest)
    return published.withColumn("metadata", F.sort_array(entries))


def ndjson_page_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the valid JSON pages as NDJSON, then read each file back and summarize its contents."""
    lake = Lake(spark, lake_dir)
    files = landing.with_contents(
        lake, archive_pages(lake, read_input(spark, data_dir, "json_pages"))
    )

    def parse_fields(line: Column) -> Column:
        return F.map_entries(F.parse_json(line).cast("map<string, variant>"))

    files = with_columns_evaluated_once(
        files, _lines=F.transform(ndjson_lines("content"), parse_fields)
    )
    all_fields = F.flatten("_lines")
    return files.select(
        "object_key",
        "response_id",
        F.array_size("_lines").cast("bigint").alias("record_count"),
        F.sort_array(F.array_distinct(all_fields["key"])).alias("field_names"),
        F.array_size(F.filter(all_fields["value"], F.is_variant_null))
        .cast("bigint")
        .alias("null_fields"),
    )


def _with_payload_columns(pages: DataFrame) -> DataFrame:
    return pages.filter(is_successful()).withColumns(
        {
            "ingest_date": utc_day("requested_at"),
            "subject": F.col("series_id"),
            "name": sanitize_token("series_id"),
        }
    )


def _has_valid_key_parts() -> Column:
    return ~is_blank("series_id") & (F.isnull("page_no") | (F.col("page_no") >= 0))
