-- uses: sound_fire_files
SELECT object_key AS _source_file, batch_id AS _batch_id, upper(feed_token) AS data_id, row_count
FROM sound_fire_files
WHERE row_count > 0
QUALIFY response_id = min(response_id) OVER (PARTITION BY object_key)
