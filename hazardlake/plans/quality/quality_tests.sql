-- uses: judged_messages, judged_detections
WITH messages AS (
    SELECT *,
        if(table_name = 'quake_reports', '', event_time::TEXT) AS key_time,
        if(table_name = 'station_readings', category, '') AS key_metric,
        count(entity_id || key_time || key_metric) OVER (PARTITION BY table_name, entity_id, key_time, key_metric)
            AS rows_with_key
    FROM judged_messages
), outcomes AS (
    SELECT table_name,
        unnest(['id_not_null', 'time_not_null', 'not_future', 'located', 'unique_key', 'accepted_values']) AS test_name,
        unnest([entity_id IS NULL, event_time IS NULL, event_time > arrived_at, contains(faults, 'bad_location'),
            rows_with_key > 1, category IS NOT NULL AND contains(faults, 'bad_category')]) AS fails
    FROM messages
    UNION ALL
    SELECT 'fire_bronze', unnest(['accepted_values', 'power_not_negative', 'file_exists']),
        unnest([lower(trim(confidence, ' ')) NOT IN ('l', 'n', 'h', ''), power < 0, object_key IS NULL])
    FROM judged_detections LEFT JOIN raw_objects ON object_key = _source_file
), suite AS (
    SELECT table_name, unnest(['id_not_null', 'time_not_null', 'not_future', 'located', 'unique_key']) AS test_name
    FROM unnest(['vessel_positions', 'quake_reports', 'station_readings', 'disaster_updates']) AS feeds(table_name)
    UNION ALL SELECT unnest(['station_readings', 'disaster_updates', 'fire_bronze']), 'accepted_values'
    UNION ALL SELECT 'fire_bronze', unnest(['power_not_negative', 'file_exists'])
)
SELECT table_name, test_name, count(o.test_name) AS tested_rows, count(*) FILTER (fails) AS failed_rows,
    if(failed_rows > 0, 'fail', 'pass') AS status
FROM suite LEFT JOIN outcomes o USING (table_name, test_name)
GROUP BY table_name, test_name
