"""Derive metadata (WAT) and plain-text conversion (WET) records from the responses in web archives.

Each derived record references its source in `WARC-Refers-To` and keeps its date, target and digests; the metadata
record also keeps all WARC and HTTP headers and references the conversion record. Each source record is parsed once,
without a shuffle, and the output is built with DataFrame functions. Record ids are derived deterministically from
the source, so retries produce identical bytes.
"""

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazardlake.llm.batches import arrow_type, make_arrow_udf, chunk_by_size
from hazardlake.llm.warc_records import parse_record, split_archive
from hazardlake.sources.objects import ObjectStore

ARCHIVE_BYTES = 64 << 20

_HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
_PARSED_RECORD_SCHEMA = f"""struct<type: string, record_id: string, target_uri: string, date: string, block_digest: string,
    payload_digest: string, truncated: string, warc_headers: {_HEADERS_SCHEMA}, http_status: int, http_headers: {_HEADERS_SCHEMA},
    title: string, links: array<struct<tag: string, target: string>>, text: string, problem: string>"""
_RECORDS_SCHEMA = pa.schema(
    {"archive": pa.string(), "position": pa.int64(), "record": pa.binary()}
)
_ARCHIVES_SCHEMA = pa.schema(
    {"object_key": pa.string(), "records": pa.int64(), "content": pa.binary()}
)

# Conventional file extensions for the two derived record types.
_FILE_EXTENSIONS = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Read `archive`, `position` and `record` from plain or gzipped files at a path or glob. Tasks stream the files."""
    paths = spark.read.format("binaryFile").load(pattern).select("path")
    return paths.mapInArrow(_read_archive_batches, from_arrow_schema(_RECORDS_SCHEMA))


def derive_records(records: DataFrame, origin: Column | None = None) -> DataFrame:
    """Derive a metadata record from each binary `record`, plus a conversion record if it contains text.

    Text is extracted in full from successful HTML and plain-text responses and resources. Returns `origin`
    (any expression that identifies the input row), `warc_type`, `record_id`, `refers_to`, `concurrent_to`,
    `target_uri`, `warc_date`, `source_block_digest`, `source_payload_digest`, `problem`, `content_length`,
    `block_digest` and the serialized `record`.

    No input is dropped: a corrupt record yields only its metadata record, with `problem` set. If the input is null
    or lacks an id or date, that row has a `problem` and a null `record`. Duplicate records yield identical output.
    Other columns are ignored, and empty input returns no rows.
    """
    origin = (F.lit(None).cast("string") if origin is None else origin).alias("origin")
    parsed = records.select(
        origin, _parse_record_column(records["record"]).alias("source")
    ).select("origin", "source.*")
    source_id = F.when(
        (F.col("record_id") != "") & (F.col("date") != ""), F.col("record_id")
    )
    conversion_id = F.when(
        F.isnotnull("text"), make_record_id(F.concat(F.lit("conversion"), source_id))
    )
    metadata = F.struct(
        "warc_headers", "http_status", "http_headers", "title", "links", "problem"
    )

    def make_record_struct(
        warc_type: str,
        record_id: Column,
        concurrent_to: Column,
        content_type: str,
        content: Column,
    ) -> Column:
        return F.struct(
            F.lit(warc_type).alias("warc_type"),
            record_id.alias("record_id"),
            concurrent_to.alias("concurrent_to"),
            F.lit(content_type).alias("content_type"),
            F.when(F.isnotnull(record_id), content).cast("binary").alias("block"),
        )

    metadata_id = make_record_id(F.concat(F.lit("metadata"), source_id))
    null_id = F.lit(None).cast("string")
    record_structs = F.array(
        make_record_struct(
            "metadata",
            metadata_id,
            conversion_id,
            "application/json",
            F.to_json(metadata),
        ),
        make_record_struct(
            "conversion",
            conversion_id,
            null_id,
            "text/plain; charset=utf-8",
            F.col("text"),
        ),
    )
    inherited_fields = {
        "refers_to": "record_id",
        "target_uri": "target_uri",
        "warc_date": "date",
        "source_block_digest": "block_digest",
        "source_payload_digest": "payload_digest",
        "problem": "problem",
    }
    source_columns = [F.col(old).alias(new) for new, old in inherited_fields.items()]
    derived = (
        parsed.select("origin", "truncated", F.inline(record_structs), *source_columns)
        .where((F.col("warc_type") == "metadata") | F.isnotnull("block"))
        .withColumns(
            {
                "content_length": F.octet_length("block").cast("bigint"),
                "block_digest": digest(F.col("block")),
            }
        )
    )
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "warc_date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Truncated": "truncated",
        "WARC-Block-Digest": "block_digest",
        "Source-Block-Digest": "source_block_digest",
        "Source-Payload-Digest": "source_payload_digest",
        "Content-Type": "content_type",
    }
    record = build_warc_record(
        {name: F.col(column) for name, column in headers.items()}, F.col("block")
    ).alias("record")
    derived_fields = ["warc_type", "record_id", "concurrent_to"]
    return derived.select(
        "origin",
        *derived_fields,
        *inherited_fields,
        "content_length",
        "block_digest",
        record,
    )


def write_archives(
    derived: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write derived records to archives, with one record type per file and one gzip member per record.

    The write is lazy and runs when the result, one row per file, is evaluated. Files are content-addressed and
    written atomically, so task retries are idempotent.
    """
    records = derived.where(F.isnotnull("record")).select("warc_type", "record")
    archives = records.mapInArrow(
        lambda batches: _pack_archive_batches(batches, archive_bytes),
        from_arrow_schema(_ARCHIVES_SCHEMA),
    )
    return ObjectStore(derived.sparkSession, output_dir).put(archives)


def build_warc_record(headers: dict[str, Column], block: Column) -> Column:
    """Build a WARC/1.1 record from the non-null headers and a binary block. Returns null if the block is null."""
    fields = {**headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header_text = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(
        header_text.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n")
    )


def digest(data: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(data, 256))


def make_record_id(name: Column) -> Column:
    """Build a record id as a version 8 UUID from the SHA-256 of `name`."""
    return F.regexp_replace(
        F.sha2(name, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _parse_record_column(record: Column) -> Column:
    parsed_type = arrow_type(_PARSED_RECORD_SCHEMA)

    def parse_records(records: pa.Array) -> pa.Array:
        return pa.array(
            [parse_record(raw_record.as_py() or b"") for raw_record in records],
            parsed_type,
        )

    return make_arrow_udf(parse_records, _PARSED_RECORD_SCHEMA)(record.cast("binary"))


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        # Spark returns URL-decoded paths, and Hadoop and Arrow use different URI schemes for S3.
        base_uri, path = re.fullmatch(
            r"(\w+:(?://[^/]*)?)/(.*)", archive, re.DOTALL
        ).groups()
        filesystem, root = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", base_uri) + "/"
        )
        with filesystem.open_input_stream(
            f"{root.rstrip('/')}/{path}", compression=None
        ) as file:
            rows = (
                {"archive": archive, "position": i, "record": record}
                for i, record in enumerate(split_archive(file))
            )
            for chunk in chunk_by_size(rows, lambda row: len(row["record"])):
                yield pa.RecordBatch.from_pylist(chunk, _RECORDS_SCHEMA)


def _pack_archive_batches(
    batches: Iterator[pa.RecordBatch], archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        (warc_type.as_py(), gzip.compress(record.as_py(), compresslevel=6, mtime=0))
        for batch in batches
        for warc_type, record in zip(batch["warc_type"], batch["record"], strict=True)
    )
    for chunk in chunk_by_size(members, lambda member: len(member[1]), archive_bytes):
        for archive_type, extension in _FILE_EXTENSIONS.items():
            if archive_members := [
                member for warc_type, member in chunk if warc_type == archive_type
            ]:
                content = b"".join(archive_members)
                key = f"{hashlib.sha256(content).hexdigest()}.{extension}"
                yield pa.record_batch(
                    [[key], [len(archive_members)], [content]], schema=_ARCHIVES_SCHEMA
                )
