-- uses: judged_messages, judged_detections
WITH items AS (
    SELECT table_name, timezone('UTC', arrived_at)::DATE::TEXT AS batch, faults, lacks_measure, event_time
    FROM judged_messages
    UNION ALL
    SELECT 'fire_bronze', _batch_id, faults, power IS NULL, detected_at FROM judged_detections
    UNION ALL
    SELECT 'fire_bronze', split_part(object_key, '/', 5), NULL, NULL, NULL
    FROM raw_objects
    WHERE starts_with(object_key, 'quarantine/stream/active_fires/ingest_date=')
        AND len(string_split(object_key, '/')) = 6
)
SELECT table_name, batch, count(faults) AS ingested_rows, count(*) FILTER (faults <> '') AS rejected_rows,
    count(*) FILTER (faults = '' AND lacks_measure) AS incomplete_rows,
    max(event_time) FILTER (faults = '') AS newest_event_time,
    count(*) FILTER (faults IS NULL) AS rejected_files
FROM items
GROUP BY ALL
