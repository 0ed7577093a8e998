-- uses: judged_stream, clean_readings
SELECT DISTINCT ON (station_id, metric, observed_at) * EXCLUDE (message_id, is_live)
FROM (
    SELECT station_id, metric, observed_at, value, lat, lon, arrived_at, message_id, false AS is_live
    FROM clean_readings
    UNION ALL
    SELECT entity_id, metric, event_time, value, lat, lon, arrived_at, message_id, true
    FROM judged_stream
    WHERE is_valid AND source_system IN ('water_gauges', 'ocean_buoys')
)
ORDER BY arrived_at DESC, message_id DESC, is_live DESC
