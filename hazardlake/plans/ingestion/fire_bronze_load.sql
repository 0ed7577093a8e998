-- uses: sound_fire_files, fire_records
SELECT r.* EXCLUDE (response_id), upper(f.feed_token) AS data_id, f.batch_id AS _batch_id,
    f.object_key AS _source_file, 'active_fires' AS _source_system, f.ingest_date AS _batch_date
FROM fire_records r
JOIN (SELECT DISTINCT ON (object_key) * FROM sound_fire_files ORDER BY response_id) f ON f.response_id = r.response_id
