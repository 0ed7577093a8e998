"""Object key naming conventions for the raw store."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column
from hazardlake.functions.text import sanitize_token

RAW_PREFIX = "api"
QUARANTINE_PREFIX = "quarantine/stream"
FIRE_SOURCE = "active_fires"
PAYLOAD_ERROR = "payload_error"

_MAX_ERROR_TOKEN_LENGTH = 64


def new_batch_id(source: str, now: datetime | None = None) -> str:
    """Generate a unique batch id that sorts by the run's start time."""
    started_at = (now or datetime.now(UTC)).astimezone(UTC)
    return f"{source}_{started_at:%Y%m%dT%H%M%SZ}_{uuid4().hex[:12]}"


def feed_token(data_id: ColumnLike = "data_id") -> Column:
    """Normalize a feed name for use in file names. Variant spellings of a feed map to the same token."""
    return F.lower(sanitize_token(data_id))


def batch_folder(prefix: str, source: ColumnLike = "source_system") -> Column:
    """Build the folder path for a row's `ingest_date` and `batch_id`."""
    date_partition = F.concat(
        F.lit("ingest_date="), F.col("ingest_date").cast("string")
    )
    return F.concat_ws("/", F.lit(prefix), source, date_partition, "batch_id")


def paged_name(name: ColumnLike, page: ColumnLike) -> Column:
    """Append the page number, if any, to the name, zero-padded so that pages sort in order."""
    suffix = F.when(as_column(page).isNotNull(), F.format_string("_page_%04d", page))
    return F.concat_ws("", name, suffix)


def raw_key(stem: ColumnLike, extension: str) -> Column:
    """Build the key `api/<source>/ingest_date=<day>/<batch>/<stem>.<extension>`."""
    return F.concat(batch_folder(RAW_PREFIX), F.lit("/"), stem, F.lit(f".{extension}"))


def quarantine_key(stem: ColumnLike, error_type: ColumnLike) -> Column:
    """Build the key `quarantine/stream/<source>/ingest_date=<day>/<batch>/<stem>_<error type>.json`."""
    error_token = F.substring(
        F.lower(sanitize_token(error_type)), 1, _MAX_ERROR_TOKEN_LENGTH
    )
    return F.concat(
        batch_folder(QUARANTINE_PREFIX),
        F.lit("/"),
        stem,
        F.lit("_"),
        error_token,
        F.lit(".json"),
    )


def is_fire_file(key: ColumnLike = "object_key") -> Column:
    """Check whether the key identifies a raw fire CSV rather than an unrelated or partially written object."""
    key = as_column(key)
    return key.startswith(f"{RAW_PREFIX}/{FIRE_SOURCE}/ingest_date=") & key.endswith(
        ".csv"
    )


def quarantined_fire_batch(key: ColumnLike = "object_key") -> Column:
    """Extract the batch id from a fire quarantine record's key; return null for any other key."""
    parts = F.split(key, "/")
    has_quarantine_prefix = as_column(key).startswith(
        f"{QUARANTINE_PREFIX}/{FIRE_SOURCE}/ingest_date="
    )
    return F.when(has_quarantine_prefix & (F.array_size(parts) == 6), F.get(parts, 4))
