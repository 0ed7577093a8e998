-- uses: sound_stream
SELECT * REPLACE (2 * message_id AS message_id) FROM quake_reports
UNION ALL BY NAME
SELECT message_id, arrived_at, source_system, entity_id AS event_id, event_ts, lat, lon, magnitude
FROM sound_stream WHERE source_system = 'earthquakes'
