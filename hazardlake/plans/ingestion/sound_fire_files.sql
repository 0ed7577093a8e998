-- uses: judged_areas
SELECT *,
    'api/active_fires/ingest_date=' || ingest_date || '/' || batch_id || '/' || feed_token || '_' || data_date || '.csv'
        AS object_key
FROM judged_areas
WHERE reason IS NULL AND iso_date IS NOT NULL
