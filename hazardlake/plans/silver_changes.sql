-- reads: fire_bronze = all_fire_rows, vessel_positions = all_positions, quake_reports = all_quakes
-- reads: station_readings = all_readings, disaster_updates = all_updates
-- uses: judged_detections, judged_positions, judged_quakes, judged_readings, judged_updates
-- The report of the incremental run without its batch ids, which name micro-batches.
WITH messages AS (
    SELECT 1 AS feed, source_system, message_id, arrived_at, faults, vessel_id AS entity_id, NULL AS metric,
        observed_at AS event_time, lat, lon, speed_knots AS measure
    FROM judged_positions
    UNION ALL
    SELECT 2, source_system, message_id, arrived_at, faults, event_id, NULL, event_ts, lat, lon, magnitude
    FROM judged_quakes
    UNION ALL
    SELECT 3, source_system, message_id, arrived_at, faults, station_id, metric, observed_at, lat, lon, value
    FROM judged_readings
    UNION ALL
    SELECT 4, source_system, message_id, arrived_at, faults, event_id, NULL, updated_at, lat, lon, magnitude
    FROM judged_updates
)
SELECT DISTINCT
    CASE WHEN faults <> '' THEN 'rejected' WHEN bool_or(source_system IS NULL) OVER same_key THEN 'updated'
        ELSE 'inserted' END AS outcome,
    source_system, m.message_id // 2 AS message_id, entity_id, metric, event_time, lat, lon, measure
FROM messages m
WINDOW same_key AS (PARTITION BY feed, faults, entity_id, metric, if(feed = 2, NULL, event_time))
QUALIFY source_system IS NOT NULL
    AND (faults <> '' OR rank() OVER (same_key ORDER BY arrived_at DESC, m.message_id DESC) = 1)
UNION ALL
SELECT CASE WHEN faults <> '' THEN 'rejected' WHEN bool_and(is_new) OVER same_key THEN 'inserted' ELSE 'updated' END,
    'active_fires', NULL, data_id, NULL, detected_at, lat, lon, nullif(power, 'inf')
FROM judged_detections
WINDOW same_key AS (PARTITION BY faults, data_id, lat, lon, detected_at)
QUALIFY is_new AND (faults <> '' OR 1 = row_number() OVER (
    same_key ORDER BY is_new DESC, latitude DESC, longitude DESC, bright_ti4 DESC, scan DESC, track DESC, acq_date DESC,
    acq_time DESC, satellite DESC, instrument DESC, confidence DESC, version DESC, bright_ti5 DESC, frp DESC))
