-- uses: judged_positions, judged_quakes, judged_readings, judged_updates
SELECT 'vessel_positions' AS table_name, message_id, arrived_at, vessel_id AS entity_id, observed_at AS event_time,
    NULL::TEXT AS category, speed_knots IS NULL AS lacks_measure, faults
FROM judged_positions
UNION ALL
SELECT 'quake_reports', message_id, arrived_at, event_id, event_ts, NULL, magnitude IS NULL, faults
FROM judged_quakes
UNION ALL
SELECT 'station_readings', message_id, arrived_at, station_id, observed_at, metric, value IS NULL, faults
FROM judged_readings
UNION ALL
SELECT 'disaster_updates', message_id, arrived_at, event_id, updated_at, alert_level, is_active IS NULL, faults
FROM judged_updates
