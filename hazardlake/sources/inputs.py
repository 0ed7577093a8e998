"""Read the input tables with explicit schemas, without schema inference."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The header of the fire source's CSV files, in order.
FIRE_COLUMNS = (
    "latitude",
    "longitude",
    "bright_ti4",
    "scan",
    "track",
    "acq_date",
    "acq_time",
    "satellite",
    "instrument",
    "confidence",
    "version",
    "bright_ti5",
    "frp",
    "daynight",
)

_MESSAGE_SCHEMA = "message_id bigint, arrived_at timestamp"

SCHEMAS = {
    "ingest_runs": """
        batch_id string, started_at timestamp, finished_at timestamp, backfill_days int,
        outcomes array<struct<data_id: string, written_count: bigint, quarantined_count: bigint,
                              error_count: bigint, errors: array<string>>>""",
    "fire_responses": """
        response_id bigint, batch_id string, endpoint string, data_id string, data_date string,
        day_range int, url string, requested_at timestamp, http_status int, latency_ms bigint, body binary""",
    "raw_objects": """
        object_key string, size_bytes bigint, etag string, written_at timestamp,
        metadata map<string, string>""",
    "fire_bronze": f"""
        {", ".join(f"{name} string" for name in FIRE_COLUMNS)},
        data_id string, _batch_id string, _ingested_at timestamp, _source_file string,
        _source_system string, _batch_date date""",
    "landed_files": """
        file_id bigint, object_key string, written_at timestamp, body binary,
        extra_metadata array<struct<meta_name: string, meta_text: string>>""",
    "json_pages": """
        response_id bigint, source_system string, batch_id string, series_id string, page_no int,
        url string, requested_at timestamp, http_status int, latency_ms bigint, body string,
        extra_metadata array<struct<meta_name: string, meta_text: string>>""",
    "vessel_positions": f"""
        {_MESSAGE_SCHEMA}, vessel_id string, vessel_name string, observed_at timestamp,
        lat double, lon double, speed_knots double""",
    "quake_reports": f"""
        {_MESSAGE_SCHEMA}, event_id string, event_ts timestamp, lat double, lon double,
        magnitude double, depth_km double""",
    "station_readings": f"""
        {_MESSAGE_SCHEMA}, station_id string, station_name string, metric string, observed_at timestamp,
        value_text string, lat double, lon double""",
    "disaster_updates": f"""
        {_MESSAGE_SCHEMA}, event_id string, event_type string, alert_level string, event_ts timestamp,
        updated_at timestamp, lat double, lon double, country string, magnitude double,
        is_active boolean, summary string""",
    "stream_messages": f"{_MESSAGE_SCHEMA}, source_system string, payload string",
    "watch_region": """
        region_id bigint, region_name string, min_lat double, max_lat double,
        min_lon double, max_lon double, active boolean""",
    "alert_rule_log": """
        alert_rule_id bigint, row_version bigint, changed_at timestamp, region_id bigint, station_id string,
        metric string, threshold double, direction string, active boolean, is_deleted boolean""",
}

# Each row in these tables holds an entire file, so read them in batches of a few rows instead of thousands.
_READER_BATCH_SIZES = {"fire_responses": 4, "landed_files": 4, "json_pages": 16}


def input_path(data_dir: str, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    def scan(session: SparkSession) -> DataFrame:
        return session.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))

    if name not in _READER_BATCH_SIZES:
        return scan(spark)
    # A scan takes its batch size from the session that created it, so lowering it would slow the caller's other scans.
    # Create this scan in a separate session, then use a union to bind the result to the caller's session.
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Application-level settings, such as memory, may be listed but cannot be changed per session.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.parquet.columnarReaderBatchSize", _READER_BATCH_SIZES[name]
    )
    return scan(spark).limit(0).union(scan(scan_session))
