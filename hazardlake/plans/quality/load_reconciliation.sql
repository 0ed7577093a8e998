-- uses: listed_fire_files
SELECT coalesce(object_key, _source_file) AS object_key,
    try_cast(regexp_extract(metadata['row_count'], '^[0-9]{1,18}$') AS BIGINT) AS expected_rows,
    coalesce(loaded, 0) AS bronze_rows,
    CASE WHEN f.object_key IS NULL THEN 'unlisted'
        WHEN bronze_rows = 0 THEN 'not_loaded'
        WHEN expected_rows IS NULL THEN 'no_count'
        WHEN bronze_rows < expected_rows THEN 'short'
        WHEN bronze_rows > expected_rows THEN 'excess'
        ELSE 'match'
    END AS status
FROM listed_fire_files f
FULL JOIN (SELECT _source_file, count(*) AS loaded FROM fire_bronze GROUP BY ALL) ON _source_file = object_key
