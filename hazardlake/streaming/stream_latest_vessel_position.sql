-- uses: judged_stream
SELECT DISTINCT ON (entity_id) entity_id AS vessel_id, event_time AS observed_at, lat, lon, speed_knots,
    least(floor(lat)::BIGINT + 90, 179) * 360 + (floor(lon)::BIGINT + 180) % 360 AS cell,
    first_value(vessel_name IGNORE NULLS) OVER (
        PARTITION BY entity_id ORDER BY event_time DESC, arrived_at DESC, message_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS vessel_name
FROM judged_stream
WHERE is_valid AND source_system = 'vessel_positions'
ORDER BY event_time DESC, arrived_at DESC, message_id DESC
