"""Parse, validate and deduplicate Bronze fire data into one typed row per detection."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.columns import is_true, with_columns_evaluated_once
from hazardlake.functions.geo import grid_cell, has_valid_coordinates
from hazardlake.functions.text import iso_date, number, trim_to_null
from hazardlake.functions.times import (
    EVENT_DAY,
    MINUTE,
    to_micros,
    utc_day,
    utc_midnight,
)
from hazardlake.operators.concurrency import run_concurrently
from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.merge import (
    estimate_shard_count,
    rebuild_table,
    upsert,
    keys_with_shard,
)
from hazardlake.plans.silver.validity import (
    publish_silver_and_quarantine,
    get_rejected_rows,
    get_valid_rows,
)
from hazardlake.sources.inputs import FIRE_COLUMNS, read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.tables import WriterOffset

# The source's satellite codes and its confidence classes: low, nominal, high.
SATELLITES = ("N", "N20", "N21")
CONFIDENCES = ("l", "n", "h")

# Latitude comes first because sorting is fastest with a high-cardinality leading column.
DETECTION_KEY = ("lat", "lon", "detected_at", "data_id")
CATEGORIES = ("satellite", "instrument", "confidence", "version", "daynight")
MEASURES = ("bright_ti4", "bright_ti5", "scan", "track", "frp")

# Deduplication keeps the row that sorts highest on these columns for each detection.
_DEDUP_ORDER = (
    "_ingested_at",
    *FIRE_COLUMNS,
    "_batch_id",
    "_source_file",
    "_source_system",
)
_QUARANTINE_LINEAGE_COLUMNS = ("source_system", "source_file", "batch_id")


def with_location_and_time(bronze: DataFrame) -> DataFrame:
    """Add `lat`, `lon` and `detected_at`, each null if parsing fails. `acq_time` is HHMM without zero padding."""
    hhmm = F.when(
        F.col("acq_time").rlike(r"\A *[0-9]{1,4} *\z"),
        F.col("acq_time").try_cast("int"),
    )
    with_hhmm = bronze.withColumn("_clock", hhmm)
    hours = F.floor(F.col("_clock") / 100)
    minutes = F.col("_clock") % 100
    micros_since_midnight = F.when(
        (hours < 24) & (minutes < 60), (hours * 60 + minutes) * to_micros(MINUTE)
    )
    return with_columns_evaluated_once(
        with_hhmm,
        # Adding zero turns -0.0 into 0.0.
        lat=number("latitude") + 0.0,
        lon=number("longitude") + 0.0,
        detected_at=F.timestamp_micros(
            F.unix_micros(utc_midnight(iso_date(F.trim("acq_date"))))
            + micros_since_midnight
        ),
    ).drop("_clock")


def detection_rejection_rules() -> dict[str, Column]:
    """Return rejection conditions keyed by reason. A row missing radiative power (`frp`) is incomplete but valid."""
    return {
        "bad_location": ~has_valid_coordinates(),
        "bad_time": F.isnull("detected_at"),
        "bad_satellite": ~is_true(F.upper(F.trim("satellite")).isin(*SATELLITES)),
        "bad_confidence": ~is_true(F.lower(F.trim("confidence")).isin(*CONFIDENCES)),
        "negative_power": has_negative_power(),
    }


def has_negative_power() -> Column:
    # Check for a minus sign first so that most values are never parsed.
    return F.col("frp").contains("-") & (number("frp") < 0)


def get_valid_detections(bronze: DataFrame) -> DataFrame:
    """Return valid Bronze rows, including duplicates, with typed natural key columns."""
    return get_valid_rows(with_location_and_time(bronze), detection_rejection_rules())


def get_rejected_detections(bronze: DataFrame) -> DataFrame:
    """Return invalid Bronze rows in full, with every failed rule and the standard quarantine lineage columns."""
    rejected = get_rejected_rows(
        with_location_and_time(bronze), detection_rejection_rules()
    ).drop("lat", "lon", "detected_at")
    return rejected.withColumns(
        {name: F.col(f"_{name}") for name in _QUARANTINE_LINEAGE_COLUMNS}
    )


def clean_detections(bronze: DataFrame) -> DataFrame:
    """Return the most recently ingested valid row for each detection, with typed columns."""
    return _select_typed_columns(
        greatest_per_key(get_valid_detections(bronze), DETECTION_KEY, _DEDUP_ORDER)
    )


def read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_detections(read_input(spark, data_dir, "fire_bronze"))


def publish_detections(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Rebuild `silver/fires` and `quarantine/fires` from all of Bronze; return the Silver table."""
    table = lake.table("silver", "fires", EVENT_DAY)
    run_concurrently(
        lake.spark,
        lambda: rebuild_table(
            table,
            _to_silver_rows(bronze),
            DETECTION_KEY,
            _deduplicate_silver_rows,
            shares=_estimate_partition_count(bronze),
        ),
        lambda: lake.publish("quarantine", "fires", get_rejected_detections(bronze)),
    )
    return table.read()


def merge_detections(
    lake: Lake, bronze_increment: DataFrame, offset: WriterOffset | None = None
) -> None:
    """Fold Bronze rows into `silver/fires`. Increments may come in any order and any number of times."""
    table = lake.table("silver", "fires", EVENT_DAY)
    upsert(
        table,
        _to_silver_rows(bronze_increment),
        DETECTION_KEY,
        _deduplicate_silver_rows,
        offset,
        partial(_estimate_partition_count, bronze_increment),
    )


def merge_loaded_fires(lake: Lake) -> None:
    """Bring `silver/fires` and `quarantine/fires` up to date with the lake's Bronze. Earlier loads are not read."""
    bronze, silver, quarantine = (
        lake.table(layer, "fires") for layer in ("bronze", "silver", "quarantine")
    )
    rows, offset = bronze.news_for(quarantine)
    # With no committed offset, the quarantine reprocesses all of Bronze, so overwrite instead of appending.
    write_quarantine = (
        quarantine.replace
        if quarantine.progress(offset.writer) is None
        else quarantine.append
    )
    run_concurrently(
        lake.spark,
        lambda: merge_detections(lake, *bronze.news_for(silver)),
        lambda: write_quarantine(get_rejected_detections(rows), offset),
    )


def silver_fires(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage fire detections: standardise names and types, deduplicate, and quarantine invalid rows."""
    silver = publish_detections(
        Lake(spark, lake_dir), read_input(spark, data_dir, "fire_bronze")
    )
    return silver.select(
        "data_id",
        "lat",
        "lon",
        "detected_at",
        *CATEGORIES,
        *MEASURES,
        "cell",
        "_batch_id",
        "_source_file",
    )


def fire_semantic_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected Bronze fire rows to separate tables; return the rejected rows."""
    bronze = read_input(spark, data_dir, "fire_bronze")
    _, rejected = publish_silver_and_quarantine(
        Lake(spark, lake_dir),
        "fire_rows",
        get_valid_detections(bronze),
        get_rejected_detections(bronze),
    )
    return rejected.select(
        *_QUARANTINE_LINEAGE_COLUMNS,
        *(
            "latitude",
            "longitude",
            "acq_date",
            "acq_time",
            "satellite",
            "confidence",
            "frp",
        ),
        "rejection_reason",
    )


def fire_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    gap_starts: date = date(2024, 3, 4),
    gap_ends: date = date(2024, 3, 8),
) -> DataFrame:
    """Backfill Silver after an outage: upsert the batches before and after the gap, then the missed batches twice."""
    lake = Lake(spark, lake_dir)
    bronze = read_input(spark, data_dir, "fire_bronze")
    batch_date = F.col("_batch_date")
    is_in_gap = (batch_date >= gap_starts) & (batch_date < gap_ends)
    for batch_filter in (
        batch_date < gap_starts,
        batch_date >= gap_ends,
        is_in_gap,
        is_in_gap,
    ):
        merge_detections(lake, bronze.filter(batch_filter))
    return lake.read("silver", "fires").select(
        "data_id",
        "lat",
        "lon",
        "detected_at",
        "confidence",
        "frp",
        "_batch_id",
        "_ingested_at",
        "first_batch_date",
    )


def _select_typed_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    case_fns = {"satellite": F.upper, "confidence": F.lower, "daynight": F.upper}
    categories = [
        (
            case_fns[name](trim_to_null(name))
            if name in case_fns
            else trim_to_null(name)
        ).alias(name)
        for name in CATEGORIES
    ]
    return rows.select(
        *DETECTION_KEY,
        *categories,
        *(number(name).alias(name) for name in MEASURES),
        grid_cell().alias("cell"),
        *("_batch_id", "_ingested_at", "_source_file"),
        *extra_columns,
    )


def _estimate_partition_count(bronze: DataFrame) -> int | None:
    return estimate_shard_count(bronze, "acq_date", "latitude")


def _to_silver_rows(bronze: DataFrame) -> DataFrame:
    """Prepare valid detections for Silver, retaining the raw row so merges and rebuilds break ties identically."""
    return get_valid_detections(bronze).select(
        *DETECTION_KEY,
        utc_day("detected_at").alias(EVENT_DAY),
        F.struct(*_DEDUP_ORDER).alias("_raw"),
        F.col("_batch_date").alias("first_batch_date"),
        F.struct("_ingested_at", "_source_file").alias("_first_load"),
    )


def _deduplicate_silver_rows(rows: DataFrame) -> DataFrame:
    first_seen_columns = ("first_batch_date", "_first_load")
    deduplicated = rows.groupBy(*keys_with_shard(rows, DETECTION_KEY), EVENT_DAY).agg(
        F.max("_raw").alias("_raw"),
        *(F.min(name).alias(name) for name in first_seen_columns),
    )
    return _select_typed_columns(
        deduplicated.select("*", "_raw.*"),
        "_source_system",
        *first_seen_columns,
        "_raw",
        EVENT_DAY,
    )
