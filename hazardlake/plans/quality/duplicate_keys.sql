-- uses: judged_detections
SELECT data_id, lat, lon, detected_at, count(*) AS row_count, count(DISTINCT _batch_id) AS batch_count,
    count(DISTINCT _source_file) AS file_count, count(DISTINCT [power]) > 1 AS power_differs
FROM judged_detections
WHERE faults = ''
GROUP BY ALL
HAVING count(*) > 1
