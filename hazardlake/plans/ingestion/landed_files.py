"""Load externally uploaded fire CSV files from the raw store, deriving lineage from their object keys.

Each file is validated once and its outcome is recorded in `audit/landed_files`. Quarantine, manifest and Bronze
are updated from that table, so a run can be interrupted at any point and the next one reads only newly landed files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.functions.columns import first_match, union_all
from hazardlake.functions.masking import SecretMasker
from hazardlake.functions.text import ISO_DATE_PATTERN, iso_date
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.lookups import broadcast_if_small
from hazardlake.plans.ingestion import landing
from hazardlake.plans.ingestion.fire_landing import file_metadata
from hazardlake.plans.ingestion.fire_loading import fire_loader
from hazardlake.plans.ingestion.fire_payloads import area_error_message, validate_bodies
from hazardlake.plans.ingestion.object_keys import FIRE_SOURCE, RAW_PREFIX, is_fire_file
from hazardlake.sources.inputs import FIRE_COLUMNS, read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import checkpoint

UPLOADS = "uploads"

_FIRE_FOLDER = f"{RAW_PREFIX}/{FIRE_SOURCE}"
_FIRE_KEY_PATTERN = rf"\A{_FIRE_FOLDER}/ingest_date=({ISO_DATE_PATTERN})/([^/]+)/([a-z0-9_]+)_({ISO_DATE_PATTERN})\.csv\z"


def store_uploads(lake: Lake, uploads: DataFrame) -> landing.WriteResults:
    """Store each `body` under its `object_key`, keeping the lowest `file_id` for duplicate keys.

    The uploader's `extra_metadata` is stored as object metadata.
    """

    def build_objects(df: DataFrame) -> DataFrame:
        metadata = landing.build_metadata(
            {"source": F.lit(FIRE_SOURCE)}, F.col("extra_metadata")
        )
        content = F.coalesce("body", F.lit(b""))
        return df.select(
            "object_key",
            "response_id",
            metadata.alias("metadata"),
            content.alias("content"),
        )

    responses = uploads.withColumnRenamed("file_id", "response_id")
    deduplicated = landing.select_first_per_key(
        lake, UPLOADS, responses, F.col("object_key"), build_objects
    )
    return landing.store_objects(lake, UPLOADS, deduplicated, may_displace=True)


def parse_object_key(key_column: str = "object_key") -> dict[str, Column]:
    """Extract lineage columns from an object key. For a malformed key, at least one of the dates is null."""
    ingest_date, batch_id, feed, data_date = (
        F.regexp_extract(key_column, _FIRE_KEY_PATTERN, group) for group in range(1, 5)
    )
    return {
        "ingest_date": iso_date(ingest_date),
        "batch_id": batch_id,
        "data_id": F.upper(feed),
        "data_date": iso_date(data_date),
    }


def find_landed_files(lake: Lake) -> DataFrame:
    """Return files from the raw fire folder or the uploads manifest that are not yet in the fire manifest.

    The uploads manifest supplies uploader metadata (`notes`) and the original key of a file stored under another path.
    """
    listing = lake.raw.list(_FIRE_FOLDER).withColumnRenamed(
        "size_bytes", "listed_bytes"
    )
    files = listing.join(
        landing.read_stored_objects(lake, UPLOADS), "stored_path", "full"
    ).select(
        F.coalesce("object_key", "stored_path").alias("object_key"),
        "stored_path",
        F.coalesce("listed_bytes", "size_bytes").alias("size_bytes"),
        F.map_entries("metadata")
        .cast("array<struct<meta_name: string, meta_text: string>>")
        .alias("notes"),
    )
    return landing.filter_new_objects(lake, FIRE_SOURCE, files)


def validate_landed_files(
    lake: Lake, files: DataFrame, masker: SecretMasker
) -> DataFrame:
    """Add each file's validation `outcome`. Contents are read only for files that pass the key checks."""
    bronze = fire_loader(lake).table
    loaded_keys = (
        bronze.read().select("_source_file").distinct()
        if bronze.exists()
        else files.select("object_key").limit(0)
    )
    key_outcome = first_match(
        {
            "ignored": ~is_fire_file(),
            "skipped": F.isnotnull("_loaded"),
            "misnamed": F.isnull("ingest_date") | F.isnull("data_date"),
        }
    )
    parsed = files.withColumns(parse_object_key()).join(
        loaded_keys.toDF("_loaded"), F.col("object_key") == F.col("_loaded"), "left"
    )
    parsed = checkpoint(parsed.withColumn("outcome", key_outcome).drop("_loaded"))
    candidates = landing.with_contents(
        lake, parsed.filter(F.isnull("outcome"))
    ).withColumnRenamed("content", "body")
    validation_columns = {
        "outcome": first_match(
            {"unsound": F.isnotnull("reason"), "header_only": F.col("row_count") == 0},
            "loaded",
        ),
        "fault": area_error_message(),
        "sample": F.when(F.isnotnull("reason"), masker.sample("body")),
        "etag": F.md5("body"),
    }
    validated = (
        validate_bodies(candidates)
        .withColumns(validation_columns)
        .select(*parsed.columns, "row_count", "fault", "sample", "etag")
    )
    return union_all([validated, parsed.filter(F.isnotnull("outcome"))])


def load_landed_files(lake: Lake, secret: str) -> DataFrame:
    """Validate new files in the raw store, quarantine invalid ones and load valid ones; return all outcomes."""
    audit_table = lake.table("audit", "landed_files")
    masker = SecretMasker(lake.spark, secret)
    files = find_landed_files(lake)
    new_files = (
        files.join(audit_table.read(), "object_key", "anti")
        if audit_table.exists()
        else files
    )
    audit_table.append(validate_landed_files(lake, new_files, masker))

    def quarantine_invalid_files() -> None:
        quarantine_table = lake.table("quarantine", "landed_files")
        new_outcomes, watermark = audit_table.news_for(quarantine_table)
        rejected = new_outcomes.filter(
            F.col("outcome").isin("misnamed", "unsound")
        ).select(
            masker.mask("object_key").alias("object_key"),
            F.coalesce(
                "fault", F.lit("The key does not name a batch, a feed and two dates")
            ).alias("rejection_reason"),
            F.current_timestamp().alias("rejection_timestamp"),
            "sample",
        )
        quarantine_table.append(rejected, watermark)

    def load_valid_files() -> None:
        manifest = lake.table("manifest", FIRE_SOURCE)
        new_outcomes, watermark = audit_table.news_for(manifest)
        manifest.append(
            _as_manifest_entries(new_outcomes.filter(F.col("outcome") == "loaded")),
            watermark,
        )
        fire_loader(lake).load(landing.read_stored_data_files(lake, FIRE_SOURCE))

    run_concurrently(lake.spark, quarantine_invalid_files, load_valid_files)
    return audit_table.read()


def landed_file_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    secret: str = SAMPLE_API_KEY,
) -> DataFrame:
    """Load externally uploaded fire files; return their Bronze rows plus one row per file that was not loaded."""
    lake = Lake(spark, lake_dir)
    write_results, _ = run_concurrently(
        spark,
        lambda: store_uploads(lake, read_input(spark, data_dir, "landed_files")),
        lambda: fire_loader(lake).adopt(read_input(spark, data_dir, "fire_bronze")),
    )
    files = load_landed_files(lake, secret).select(
        "outcome", F.col("object_key").alias("_source_file")
    )
    write_results.require_written()
    is_loaded = F.col("outcome") == "loaded"
    loaded = lake.read("bronze", "fires").join(
        broadcast_if_small(files.filter(is_loaded)), "_source_file"
    )
    bronze_rows = loaded.select(
        *("outcome", "_source_file", *FIRE_COLUMNS, "data_id"),
        parse_object_key("_source_file")["data_date"].alias("data_date"),
        *("_batch_id", "_source_system", "_batch_date"),
    )
    return union_all([bronze_rows, files.filter(~is_loaded)])


def _as_manifest_entries(valid_files: DataFrame) -> DataFrame:
    entries = valid_files.withColumn("source_system", F.lit(FIRE_SOURCE)).withColumns(
        {
            "response_id": F.lit(None).cast("bigint"),
            "subject": F.col("data_id"),
            "record_count": F.col("row_count"),
            "metadata": file_metadata(F.col("notes")),
            "write_error": F.lit(None).cast("string"),
            "written_at": F.current_timestamp(),
        }
    )
    return entries.select(StructType.fromDDL(landing.MANIFEST_SCHEMA).names)
