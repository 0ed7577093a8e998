-- uses: sound_fire_files
SELECT object_key, response_id, octet_length(body) AS size_bytes, md5(body) AS etag,
    row_count AS record_count, data_id, data_date
FROM sound_fire_files
WHERE row_count > 0
QUALIFY response_id = min(response_id) OVER (PARTITION BY object_key)
