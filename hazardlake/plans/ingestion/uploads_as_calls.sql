SELECT DISTINCT ON (object_key) file_id AS response_id, object_key AS url, body, 'area' AS endpoint, 200 AS http_status,
    '' AS batch_id, '' AS data_id, '' AS data_date, written_at AS requested_at
FROM landed_files
ORDER BY file_id
