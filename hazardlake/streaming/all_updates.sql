-- uses: sound_stream
SELECT * REPLACE (2 * message_id AS message_id) FROM disaster_updates
UNION ALL BY NAME
SELECT message_id, arrived_at, source_system, entity_id AS event_id, alert_level, event_ts, event_time AS updated_at,
    lat, lon, magnitude, is_active
FROM sound_stream WHERE source_system = 'disaster_alerts'
