-- uses: listed_fire_files
SELECT file_name[:-16] AS feed_token,
    try_cast(regexp_extract(file_name[-14:-5], '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS data_date,
    count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, min(written_at) AS first_written_at,
    last(object_key ORDER BY written_at, object_key) AS latest_key
FROM listed_fire_files
WHERE length(file_name) > 15 AND file_name[-15] = '_' AND data_date IS NOT NULL
GROUP BY ALL
