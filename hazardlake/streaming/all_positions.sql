-- uses: sound_stream
SELECT * REPLACE (2 * message_id AS message_id) FROM vessel_positions
UNION ALL BY NAME
SELECT message_id, arrived_at, source_system, entity_id AS vessel_id, event_time AS observed_at, lat, lon, speed_knots
FROM sound_stream WHERE source_system = 'vessel_positions'
