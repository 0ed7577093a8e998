"""Ingest paginated statistics through the raw store into one Bronze table per source."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.functions.columns import with_columns_evaluated_once
from hazardlake.functions.json_text import with_json_fields
from hazardlake.functions.masking import SecretMasker
from hazardlake.plans.ingestion import landing
from hazardlake.plans.ingestion.bronze import LINEAGE_COLUMNS, BronzeLoader
from hazardlake.plans.ingestion.calls import is_successful
from hazardlake.plans.ingestion.object_keys import paged_name
from hazardlake.plans.ingestion.page_landing import (
    ndjson_lines,
    build_page_payloads,
    with_ndjson_object,
)
from hazardlake.plans.ingestion.pages import (
    COUNTRY_INDICATORS,
    ECONOMIC_SERIES,
    PagedSource,
)
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake


def ingest_pages(
    lake: Lake, pages: DataFrame, source: PagedSource, secret: str
) -> DataFrame:
    """Land the source's valid pages, quarantine each invalid page as a whole, and return its Bronze table.

    Bronze keeps every response, even a page fetched twice in one batch, so file names end with the response id.
    """
    payloads = build_page_payloads(pages.filter(F.col("source_system") == source.name))
    stem = F.format_string("%s_call_%d", paged_name("name", "page_no"), "response_id")
    valid_objects = with_ndjson_object(payloads.filter(F.isnull("error_message")), stem)
    masker = SecretMasker(lake.spark, secret)
    rejected = landing.with_samples(
        payloads.filter(F.isnotnull("error_message")), masker
    )
    quarantine_objects = landing.build_quarantine_objects(rejected, masker)
    landing.store_objects_or_raise(
        lake,
        source.name,
        valid_objects.select(*landing.OBJECT_COLUMNS).unionByName(quarantine_objects),
    )
    loader = BronzeLoader(lake, source.name, partial(parse_ndjson_files, source=source))
    return loader.load(landing.read_stored_data_files(lake, source.name))


def parse_ndjson_files(files: DataFrame, source: PagedSource) -> DataFrame:
    """Parse each line of each file into a Bronze row with the source's fixed schema."""
    lines = files.select(
        "response_id",
        "subject",
        *LINEAGE_COLUMNS,
        F.posexplode(ndjson_lines("content")).alias("_place", "_line"),
    )
    records = with_columns_evaluated_once(lines, _record=F.parse_json("_line"))
    return with_json_fields(records, "_record", source.members).select(
        "response_id",
        (F.col("_place") + 1).alias("record_no"),
        F.col("subject").alias(source.id_column),
        *source.members,
        *LINEAGE_COLUMNS,
    )


def series_bronze_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY
) -> DataFrame:
    """Ingest the economic series and return their Bronze rows. Values remain strings, including the "." marker."""
    pages = read_input(spark, data_dir, "json_pages")
    return ingest_pages(Lake(spark, lake_dir), pages, ECONOMIC_SERIES, secret).drop(
        "_ingested_at", "_source_file"
    )


def indicator_bronze_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY
) -> DataFrame:
    """Ingest the country indicators and report each batch's pages, rows, countries and years."""
    lake = Lake(spark, lake_dir)
    pages = read_input(spark, data_dir, "json_pages").filter(
        F.col("source_system") == COUNTRY_INDICATORS.name
    )
    bronze = ingest_pages(lake, pages, COUNTRY_INDICATORS, secret)

    files = landing.read_stored_data_files(lake, COUNTRY_INDICATORS.name).select(
        "response_id", "object_key"
    )
    page_counts = (
        pages.join(files, "response_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count("object_key").alias("pages_written"),
            F.count_if(is_successful() & F.isnull("object_key")).alias(
                "pages_quarantined"
            ),
            F.count_if(~is_successful()).alias("pages_failed"),
        )
    )
    year = F.when(F.col("year").rlike(r"\A[0-9]{4}\z"), F.col("year").try_cast("int"))
    row_counts = bronze.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country_id").alias("country_count"),
        F.count_distinct("indicator_id").alias("indicator_count"),
        F.min(year).alias("min_year"),
        F.max(year).alias("max_year"),
        F.count_if(F.isnull("value")).alias("null_values"),
    )
    report = page_counts.join(row_counts, "batch_id", "left")
    return report.fillna(
        0, ["row_count", "country_count", "indicator_count", "null_values"]
    )
