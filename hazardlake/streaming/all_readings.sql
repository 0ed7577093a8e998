-- uses: sound_stream
SELECT * REPLACE (2 * message_id AS message_id) FROM station_readings
UNION ALL BY NAME
SELECT message_id, arrived_at, source_system, entity_id AS station_id, metric, event_time AS observed_at, value_text,
    lat, lon
FROM sound_stream WHERE source_system IN ('water_gauges', 'ocean_buoys')
