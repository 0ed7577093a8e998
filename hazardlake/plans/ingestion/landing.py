"""Land payloads from any source in the raw store and record the writes in a manifest.

A payload row has `response_id`, `source_system`, `batch_id`, `ingest_date`, `subject` (the feed or
series identifier used in Bronze), `name` (its file stem in object keys) and `page_no`.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlake.functions.columns import ColumnLike, as_column
from hazardlake.functions.masking import SecretMasker
from hazardlake.operators.checks import DataQualityError, row_as_json
from hazardlake.operators.dedup import find_duplicate_keys
from hazardlake.operators.lookups import (
    broadcast_if_small,
    skew_safe,
    materialize_lookup,
)
from hazardlake.plans.ingestion.object_keys import (
    PAYLOAD_ERROR,
    QUARANTINE_PREFIX,
    paged_name,
    quarantine_key,
)
from hazardlake.sources.lake import Lake
from hazardlake.sources.objects import KEY_CONFLICT_ERROR
from hazardlake.sources.scratch import checkpoint

OBJECT_COLUMNS = (
    "object_key",
    "response_id",
    "source_system",
    "batch_id",
    "ingest_date",
    "subject",
    "record_count",
    "metadata",
    "content",
)

MANIFEST_SCHEMA = """
    object_key string, response_id bigint, source_system string, batch_id string, ingest_date date, subject string,
    record_count bigint, metadata map<string, string>, stored_path string, size_bytes bigint, etag string,
    write_error string, written_at timestamp"""

QUARANTINE_RECORD_SCHEMA = """
    response_id bigint, object_key string, source string, name string, page int, batch_id string,
    ingest_date date, rejected_at timestamp, error_type string, error_message string,
    raw_data struct<sample: string>, response_metadata struct<url: string>"""

_MIN_BYTES_PER_TASK = 4 << 20
_MAX_BYTES_PER_TASK = 512 << 20
_FILE_OPEN_COST_BYTES = 32 << 10


class WriteResults(NamedTuple):
    """One row per attempted object write, and the number of failed writes."""

    rows: DataFrame
    failures: int

    def require_written(self) -> None:
        if self.failures:
            require_written(self.rows)


def store_objects(
    lake: Lake, manifest_name: str, objects: DataFrame, may_displace: bool = False
) -> WriteResults:
    """Write the objects that the manifest does not list yet.

    A failed write does not raise: it is recorded in `write_error` and retried on a later call.
    """
    objects = filter_new_objects(lake, manifest_name, objects)
    # A quarantine record from an interrupted run differs only in its rejection time, so keep it and ignore the conflict.
    already_quarantined = _is_quarantine_record() & F.col("write_error").eqNullSafe(
        KEY_CONFLICT_ERROR
    )
    write_results = lake.raw.put(objects, may_displace).withColumns(
        {
            "write_error": F.when(~already_quarantined, F.col("write_error")),
            "written_at": F.current_timestamp(),
        }
    )
    error_metrics = Observation()
    manifest_rows = lake.table("manifest", manifest_name).log(
        write_results.observe(error_metrics, F.count("write_error").alias("count"))
    )
    return WriteResults(manifest_rows, error_metrics.get["count"])


def select_first_per_key(
    lake: Lake,
    manifest_name: str,
    responses: DataFrame,
    key: Column,
    build_objects: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one object per key not yet stored, built from the valid response with the lowest `response_id`.

    `build_objects` validates responses and converts the valid ones to objects. Deduplication uses only ids and keys,
    so it shuffles no bodies, and only bodies with duplicate keys are validated twice.
    """
    response_keys = responses.select("response_id", key.alias("object_key"))
    new_keys = filter_new_objects(lake, manifest_name, response_keys)
    duplicates = new_keys.join(
        skew_safe(find_duplicate_keys(new_keys, ["object_key"])), "object_key", "semi"
    )
    duplicate_ids = materialize_lookup(duplicates.select("response_id"))
    valid_duplicates = build_objects(
        responses.join(duplicate_ids, "response_id", "semi")
    )
    excluded_ids = duplicate_ids.exceptAll(
        valid_duplicates.groupBy("object_key")
        .agg(F.min("response_id"))
        .drop("object_key")
    )
    if new_keys is not response_keys:
        excluded_ids = excluded_ids.union(
            response_keys.subtract(new_keys).select("response_id")
        )
    return build_objects(
        responses.join(materialize_lookup(excluded_ids), "response_id", "anti")
    )


def store_objects_or_raise(lake: Lake, manifest_name: str, objects: DataFrame) -> None:
    """Like `store_objects`, but raise afterwards if a write failed."""
    store_objects(lake, manifest_name, objects).require_written()


def require_written(write_results: DataFrame) -> None:
    """Evaluate all write results and raise `DataQualityError` if any write failed."""
    failed = write_results.filter(F.isnotnull("write_error"))
    count, example = failed.agg(
        F.count("*"), F.min(F.concat_ws(": ", "object_key", "write_error"))
    ).first()
    if count:
        raise DataQualityError(
            f"{count} objects could not be stored, such as {example}"
        )


def read_stored_objects(lake: Lake, manifest_name: str) -> DataFrame:
    """Return one row per successfully stored object, with its size, checksum and metadata."""
    manifest = lake.table("manifest", manifest_name)
    entries = (
        manifest.read()
        if manifest.exists()
        else lake.spark.createDataFrame([], MANIFEST_SCHEMA).limit(0)
    )
    return entries.filter(F.col("write_error").isNull()).drop("write_error")


def filter_new_objects(lake: Lake, manifest_name: str, objects: DataFrame) -> DataFrame:
    """Return the objects whose key the manifest does not list as stored."""
    if not lake.table("manifest", manifest_name).exists():
        return objects
    stored_keys = broadcast_if_small(
        read_stored_objects(lake, manifest_name).select("object_key")
    )
    return objects.join(stored_keys, "object_key", "anti").select(objects.columns)


def read_stored_data_files(lake: Lake, manifest_name: str) -> DataFrame:
    """Return the manifest entries of stored data files, excluding quarantine records."""
    return read_stored_objects(lake, manifest_name).filter(~_is_quarantine_record())


def read_cost_bytes() -> Column:
    """Estimate an object's read cost in bytes: its size plus a fixed file open cost."""
    return F.col("size_bytes") + _FILE_OPEN_COST_BYTES


def with_contents(
    lake: Lake, objects: DataFrame, total_cost_bytes: int | None = None
) -> DataFrame:
    """Add each stored object's `content`, choosing the partition count from the total `read_cost_bytes`."""
    total_cost_bytes = (
        objects.agg(F.sum(read_cost_bytes())).first()[0]
        if total_cost_bytes is None
        else total_cost_bytes
    ) or 1
    bytes_per_core = total_cost_bytes / lake.spark.sparkContext.defaultParallelism
    bytes_per_task = min(max(bytes_per_core, _MIN_BYTES_PER_TASK), _MAX_BYTES_PER_TASK)
    return lake.raw.get(
        objects.repartition(math.ceil(total_cost_bytes / bytes_per_task))
    )


def build_metadata(
    defaults: Mapping[str, ColumnLike], extra_metadata: Column | None = None
) -> Column:
    """Build object metadata as a map of strings.

    `extra_metadata` is an array of (`meta_name`, `meta_text`) structs. Their names are lower-cased, and
    later entries override earlier ones, including defaults. Entries with a null name or value are dropped.
    """

    def build_entry(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), value.cast("string").alias("text"))

    def has_name_and_value(entry: Column) -> Column:
        return entry["name"].isNotNull() & entry["text"].isNotNull()

    def upsert_entry(acc: Column, entry: Column) -> Column:
        other_entries = F.map_filter(acc, lambda name, _: name != entry["name"])
        return F.map_concat(other_entries, F.create_map(entry["name"], entry["text"]))

    default_entries = F.array(
        *(
            build_entry(F.lit(name), as_column(value))
            for name, value in defaults.items()
        )
    )
    default_map = F.map_from_entries(
        F.filter(default_entries, has_name_and_value)
    ).cast("map<string, string>")
    if extra_metadata is None:
        return default_map
    extra_entries = F.transform(
        extra_metadata,
        lambda entry: build_entry(F.lower(entry["meta_name"]), entry["meta_text"]),
    )
    return F.coalesce(
        F.aggregate(
            F.filter(extra_entries, has_name_and_value), default_map, upsert_entry
        ),
        default_map,
    )


def payload_metadata() -> dict[str, ColumnLike]:
    """Map a payload's lineage metadata keys to their source columns."""
    return {
        "source": "source_system",
        "name": "name",
        "batch_id": "batch_id",
        "ingest_date": "ingest_date",
        "page": "page_no",
    }


def rejection_metadata() -> Column:
    """Build the metadata for a payload's quarantine record."""
    return build_metadata(
        {
            **payload_metadata(),
            "error_type": F.lit(PAYLOAD_ERROR),
            "quarantined": F.lit("true"),
        }
    )


def rejection_key() -> Column:
    """Build the object key for a payload's quarantine record."""
    return quarantine_key(paged_name("name", "page_no"), F.lit(PAYLOAD_ERROR))


def with_samples(rejected: DataFrame, masker: SecretMasker) -> DataFrame:
    """Eagerly checkpoint rejected payloads, replacing each `body` with a masked `sample`."""
    payload_columns = [
        "response_id",
        "source_system",
        "batch_id",
        "ingest_date",
        "subject",
        "name",
        "page_no",
    ]
    return checkpoint(
        rejected.select(
            *payload_columns,
            "error_message",
            "url",
            masker.sample("body").alias("sample"),
        )
    )


def build_quarantine_objects(rejected: DataFrame, masker: SecretMasker) -> DataFrame:
    """Build one JSON record per rejected payload, with its `error_message`, masked `url` and body `sample`.

    On a key collision all payloads are kept: the lowest `response_id` keeps the key, and the others get
    their id appended before the extension.
    """
    keyed_payloads = rejected.withColumn("object_key", rejection_key())
    min_id_per_key = keyed_payloads.groupBy("object_key").agg(
        F.min("response_id").alias("_owner")
    )
    suffixed_key = F.regexp_replace(
        "object_key", r"\.json\z", F.format_string("_%d.json", "response_id")
    )
    records = keyed_payloads.join(skew_safe(min_id_per_key), "object_key").withColumns(
        {
            "object_key": F.when(
                F.col("response_id") == F.col("_owner"), F.col("object_key")
            ).otherwise(suffixed_key),
            "source": F.col("source_system"),
            "page": F.col("page_no"),
            "rejected_at": F.current_timestamp(),
            "error_type": F.lit(PAYLOAD_ERROR),
            "error_message": masker.mask("error_message"),
            "raw_data": F.struct("sample"),
            "response_metadata": F.struct(masker.mask("url").alias("url")),
            "record_count": F.lit(None).cast("bigint"),
            "metadata": rejection_metadata(),
        }
    )
    content = row_as_json(StructType.fromDDL(QUARANTINE_RECORD_SCHEMA).names).cast(
        "binary"
    )
    return records.withColumn("content", content).select(*OBJECT_COLUMNS)


def read_quarantine_records(lake: Lake, manifest_name: str) -> DataFrame:
    """Read and parse the stored quarantine records."""
    files = with_contents(
        lake, read_stored_objects(lake, manifest_name).filter(_is_quarantine_record())
    )
    return files.select(
        F.inline(
            F.array(
                F.from_json(F.col("content").cast("string"), QUARANTINE_RECORD_SCHEMA)
            )
        )
    )


def _is_quarantine_record() -> Column:
    return F.col("object_key").startswith(QUARANTINE_PREFIX)
