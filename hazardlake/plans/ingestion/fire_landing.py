"""Land fire responses: store valid ones byte for byte in the raw store and quarantine invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.functions.columns import first_match
from hazardlake.functions.masking import SecretMasker
from hazardlake.functions.text import iso_date
from hazardlake.functions.times import utc_day
from hazardlake.operators.lookups import materialize_lookup
from hazardlake.plans.ingestion import landing
from hazardlake.plans.ingestion.calls import (
    filter_area_calls,
    is_successful,
    get_last_attempts,
)
from hazardlake.plans.ingestion.fire_payloads import area_error_message, judge_areas
from hazardlake.plans.ingestion.object_keys import FIRE_SOURCE, feed_token, raw_key
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.objects import ObjectStore


def as_payloads(calls: DataFrame) -> DataFrame:
    """Add the payload columns that `landing` expects to area calls."""
    return calls.withColumns(
        {
            "source_system": F.lit(FIRE_SOURCE),
            "ingest_date": utc_day("requested_at"),
            "subject": F.upper(feed_token()),
            "name": F.concat_ws("_", feed_token(), "data_date"),
            "page_no": F.lit(None).cast("int"),
        }
    )


def file_metadata(extra_metadata: Column | None = None) -> Column:
    """Build the metadata for a valid fire file, extended or overridden by `extra_metadata`."""
    base_fields = {
        name: name
        for name in ("data_id", "data_date", "batch_id", "ingest_date", "row_count")
    }
    return landing.build_metadata(
        {"source": "source_system", **base_fields}, extra_metadata
    )


def build_csv_objects(valid_calls: DataFrame) -> DataFrame:
    """Build raw objects for area calls accepted by `judge_areas`, including `extra_metadata` if that column exists."""
    objects = as_payloads(valid_calls).withColumns(
        {
            "object_key": raw_key("name", "csv"),
            "record_count": F.col("row_count"),
            "metadata": file_metadata(
                F.col("extra_metadata")
                if "extra_metadata" in valid_calls.columns
                else None
            ),
            "content": F.col("body"),
        }
    )
    return objects.select(*landing.OBJECT_COLUMNS)


def store_fire_files(lake: Lake, responses: DataFrame, min_rows: int = 1) -> DataFrame:
    """Store every valid body with at least `min_rows` rows and return the manifest of all fire files.

    When calls share an object key, the first is kept, as it would be with sequential writes.
    """

    def build_valid_objects(calls: DataFrame) -> DataFrame:
        return build_csv_objects(
            judge_areas(calls).filter(F.col("row_count") >= min_rows)
        )

    payloads = as_payloads(
        filter_area_calls(responses).filter(
            is_successful() & iso_date("data_date").isNotNull()
        )
    )
    deduplicated = landing.select_first_per_key(
        lake, FIRE_SOURCE, payloads, raw_key("name", "csv"), build_valid_objects
    )
    landing.store_objects_or_raise(lake, FIRE_SOURCE, deduplicated)
    return landing.read_stored_data_files(lake, FIRE_SOURCE)


def scan_expected_files(store: ObjectStore, expected: DataFrame) -> DataFrame:
    """Add the `state`, `size_bytes` and `md5` of the file at each `object_key`."""
    size = F.octet_length("content").cast("bigint")
    state = first_match(
        {"missing": F.isnull("content"), "empty": size == 0}, otherwise="present"
    )
    return store.get(expected).select(
        *expected.columns,
        state.alias("state"),
        size.alias("size_bytes"),
        F.md5("content").alias("md5"),
    )


def payload_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land each area call's final response, then report each expected file as missing, empty or present."""
    store = Lake(spark, lake_dir).raw
    key = F.format_string(
        f"replies/{FIRE_SOURCE}/%s/%d.body",
        utc_day("requested_at").cast("string"),
        "response_id",
    )
    expected = _deduplicate_area_calls(
        read_input(spark, data_dir, "fire_responses")
    ).withColumn("object_key", key)
    bodies = expected.filter(is_successful()).select(
        "object_key", F.coalesce("body", F.lit(b"")).alias("content")
    )
    landing.require_written(store.put(bodies))
    calls = expected.select(
        "response_id", "batch_id", "data_id", "data_date", "object_key"
    )
    return scan_expected_files(store, calls).drop("object_key")


def raw_payload_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid, non-empty fire CSVs to the raw store, then read back their size, checksum and metadata."""
    lake = Lake(spark, lake_dir)
    stored = store_fire_files(lake, read_input(spark, data_dir, "fire_responses"))
    return landing.with_contents(lake, stored).select(
        "object_key",
        "response_id",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("etag"),
        "record_count",
        F.col("metadata")["data_id"].alias("data_id"),
        F.col("metadata")["data_date"].alias("data_date"),
    )


def quarantine_sink(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY,
) -> DataFrame:
    """Write a quarantine record for each rejected fire CSV, with the API key masked, and read the records back."""
    lake = Lake(spark, lake_dir)
    masker = SecretMasker(spark, secret)
    calls = _deduplicate_area_calls(read_input(spark, data_dir, "fire_responses"))
    invalid_calls = judge_areas(
        calls.filter(is_successful() & iso_date("data_date").isNotNull())
    ).filter(F.isnotnull("reason"))
    rejected = landing.with_samples(
        as_payloads(invalid_calls).withColumn("error_message", area_error_message()),
        masker,
    )
    landing.store_objects_or_raise(
        lake, FIRE_SOURCE, landing.build_quarantine_objects(rejected, masker)
    )
    return landing.read_quarantine_records(lake, FIRE_SOURCE).select(
        "response_id",
        "object_key",
        "source",
        "name",
        "batch_id",
        "ingest_date",
        "error_type",
        "error_message",
        "response_metadata.url",
        "raw_data.sample",
    )


def _deduplicate_area_calls(responses: DataFrame) -> DataFrame:
    """Keep each area call's last attempt, anti-joining the few superseded IDs to avoid shuffling the bodies."""
    calls = filter_area_calls(responses)
    superseded_ids = calls.select("response_id").subtract(
        get_last_attempts(calls).select("response_id")
    )
    return calls.join(materialize_lookup(superseded_ids), "response_id", "anti")
