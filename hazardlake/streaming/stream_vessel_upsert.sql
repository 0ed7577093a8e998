-- uses: judged_stream, clean_positions
SELECT DISTINCT ON (vessel_id, observed_at) * EXCLUDE (message_id, is_live)
FROM (
    SELECT vessel_id, observed_at, lat, lon, speed_knots, arrived_at, message_id, false AS is_live FROM clean_positions
    UNION ALL
    SELECT entity_id, event_time, lat, lon, speed_knots, arrived_at, message_id, true
    FROM judged_stream
    WHERE is_valid AND source_system = 'vessel_positions'
)
ORDER BY arrived_at DESC, message_id DESC, is_live DESC
