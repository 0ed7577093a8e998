"""Job registry. Each job takes a SparkSession and the input data directory, and returns a DataFrame."""

from hazardlake.plans.daily import daily_lakehouse_run
from hazardlake.plans.gold.alerts import alert_evaluation, snapshot_as_of
from hazardlake.plans.gold.disasters import disaster_corroboration, event_reconciliation
from hazardlake.plans.gold.fires import (
    active_fire_hotspots,
    approx_fire_power_quantiles,
    fire_activity,
    fire_complexes,
)
from hazardlake.plans.gold.overview import (
    hexagon_coverage,
    hexagon_spatial_key,
    region_daily_kpis,
    spatial_key_coverage,
)
from hazardlake.plans.gold.quakes import (
    event_vessel_proximity,
    nearest_vessel_observation,
    quake_sequences,
    quake_vessel_exposure,
)
from hazardlake.plans.gold.stars import (
    disaster_star_schema,
    fire_star_schema,
    station_star_schema,
    vessel_star_schema,
)
from hazardlake.plans.gold.stations import (
    buoy_anomalies,
    flood_episodes,
    gauge_flood_status,
    gauge_rate_of_change,
    latest_observation,
    rolling_baseline,
)
from hazardlake.plans.gold.vessels import (
    approx_region_vessel_counts,
    region_assignment,
    vessel_region_visits,
    vessel_track_checks,
)
from hazardlake.plans.incremental import incremental_lakehouse_run
from hazardlake.plans.ingestion.configuration import config_sync
from hazardlake.plans.ingestion.fire_landing import (
    payload_scan,
    quarantine_sink,
    raw_payload_sink,
)
from hazardlake.plans.ingestion.fire_loading import fire_bronze_load, fire_load_recovery
from hazardlake.plans.ingestion.fire_payloads import (
    availability_scan,
    header_drift_report,
    source_lag,
    structural_validation,
)
from hazardlake.plans.ingestion.fire_planning import (
    fire_backfill_plan,
    payload_routing,
    raw_inventory,
)
from hazardlake.plans.ingestion.fire_runs import (
    fire_fetch_and_validate,
    fire_ingest_batch,
)
from hazardlake.plans.ingestion.fire_verdicts import fire_load_verdict
from hazardlake.plans.ingestion.landed_files import landed_file_load
from hazardlake.plans.ingestion.page_landing import ndjson_page_sink, raw_manifest
from hazardlake.plans.ingestion.page_loading import (
    indicator_bronze_load,
    series_bronze_load,
)
from hazardlake.plans.marts import business_dashboard
from hazardlake.plans.models.fire_confidence import fire_confidence_model
from hazardlake.plans.models.gauges import (
    gauge_discharge_check,
    gauge_height_forecast,
    gauge_rating_curve,
)
from hazardlake.plans.quality.dashboard import (
    approx_delivery_delay,
    freshness_sla,
    quality_summary,
)
from hazardlake.plans.quality.integrity import quality_tests, relationship_check
from hazardlake.plans.quality.loads import (
    duplicate_keys,
    feed_row_counts,
    load_reconciliation,
    run_status,
)
from hazardlake.plans.quality.overview import quality_dashboard
from hazardlake.plans.quality.profiles import series_profile
from hazardlake.plans.quality.request_logs import (
    request_validation,
    secret_redaction,
    source_health,
)
from hazardlake.plans.quality.sensors import stuck_sensors
from hazardlake.plans.silver.feed_tables import (
    feed_semantic_quarantine,
    silver_disaster_updates,
    silver_earthquakes,
    silver_station_readings,
    silver_vessel_positions,
)
from hazardlake.plans.silver.fires import (
    fire_incremental_upsert,
    fire_semantic_quarantine,
    silver_fires,
)
from hazardlake.plans.silver.series import silver_series
from hazardlake.plans.silver.snapshots import (
    disaster_scd2_snapshot,
    station_scd2_snapshot,
)
from hazardlake.streaming.disasters import stream_disaster_level_changes
from hazardlake.streaming.hazards import stream_to_gold
from hazardlake.streaming.health import stream_freshness, stream_outages
from hazardlake.streaming.landing import stream_quarantine, stream_to_bronze
from hazardlake.streaming.silver import stream_reading_upsert, stream_vessel_upsert
from hazardlake.streaming.stations import stream_alert_evaluation, stream_dedup_readings
from hazardlake.streaming.vessels import (
    stream_latest_vessel_position,
    stream_quake_vessel_proximity,
)

JOBS_BY_AREA = {
    "ingestion": (
        config_sync,
        payload_scan,
        raw_payload_sink,
        quarantine_sink,
        fire_bronze_load,
        fire_load_recovery,
        landed_file_load,
        availability_scan,
        structural_validation,
        header_drift_report,
        source_lag,
        raw_inventory,
        fire_backfill_plan,
        payload_routing,
        fire_fetch_and_validate,
        fire_ingest_batch,
        fire_load_verdict,
        raw_manifest,
        ndjson_page_sink,
        series_bronze_load,
        indicator_bronze_load,
    ),
    "silver": (
        silver_earthquakes,
        silver_vessel_positions,
        silver_station_readings,
        silver_disaster_updates,
        feed_semantic_quarantine,
        silver_fires,
        fire_semantic_quarantine,
        fire_incremental_upsert,
        silver_series,
        disaster_scd2_snapshot,
        station_scd2_snapshot,
    ),
    "gold": (
        alert_evaluation,
        snapshot_as_of,
        disaster_corroboration,
        event_reconciliation,
        fire_activity,
        active_fire_hotspots,
        fire_complexes,
        approx_fire_power_quantiles,
        region_daily_kpis,
        spatial_key_coverage,
        hexagon_spatial_key,
        hexagon_coverage,
        quake_vessel_exposure,
        event_vessel_proximity,
        nearest_vessel_observation,
        quake_sequences,
        fire_star_schema,
        vessel_star_schema,
        station_star_schema,
        disaster_star_schema,
        rolling_baseline,
        gauge_rate_of_change,
        latest_observation,
        buoy_anomalies,
        gauge_flood_status,
        flood_episodes,
        region_assignment,
        vessel_region_visits,
        vessel_track_checks,
        approx_region_vessel_counts,
    ),
    "quality": (
        quality_summary,
        freshness_sla,
        approx_delivery_delay,
        quality_tests,
        relationship_check,
        load_reconciliation,
        feed_row_counts,
        duplicate_keys,
        run_status,
        series_profile,
        request_validation,
        secret_redaction,
        source_health,
        stuck_sensors,
        quality_dashboard,
    ),
    "models": (
        fire_confidence_model,
        gauge_rating_curve,
        gauge_discharge_check,
        gauge_height_forecast,
    ),
    "end to end": (
        daily_lakehouse_run,
        incremental_lakehouse_run,
        business_dashboard,
    ),
    "streaming": (
        stream_disaster_level_changes,
        stream_freshness,
        stream_outages,
        stream_to_bronze,
        stream_quarantine,
        stream_vessel_upsert,
        stream_reading_upsert,
        stream_dedup_readings,
        stream_alert_evaluation,
        stream_latest_vessel_position,
        stream_quake_vessel_proximity,
        stream_to_gold,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
