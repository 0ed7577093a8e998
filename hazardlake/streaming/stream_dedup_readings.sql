-- uses: judged_stream
SELECT DISTINCT ON (entity_id, metric, event_time)
    entity_id AS station_id, metric, event_time AS observed_at, message_id, arrived_at, value
FROM judged_stream
WHERE is_timely AND source_system IN ('water_gauges', 'ocean_buoys')
ORDER BY arrived_at, message_id
