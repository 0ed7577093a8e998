-- reads: fire_responses = uploads_as_calls
-- uses: judged_areas, fire_records
WITH uploads AS (
    SELECT response_id, url AS object_key,
        regexp_extract(url, '^api/active_fires/ingest_date=(\d{4}-\d\d-\d\d)/([^/]+)/([a-z0-9_]+)_(\d{4}-\d\d-\d\d)[.]csv$',
            ['ingested', 'batch', 'feed', 'dated']) AS part,
        CASE WHEN NOT (starts_with(url, 'api/active_fires/ingest_date=') AND ends_with(url, '.csv')) THEN 'ignored'
            WHEN url IN (SELECT _source_file FROM fire_bronze) THEN 'skipped'
            WHEN (year(try_cast(part['ingested'] AS DATE)) * year(try_cast(part['dated'] AS DATE)) > 0) IS NOT TRUE
                THEN 'misnamed'
            WHEN reason IS NOT NULL THEN 'unsound'
            WHEN row_count = 0 THEN 'header_only'
            ELSE 'loaded'
        END AS outcome
    FROM judged_areas
)
SELECT outcome, object_key AS _source_file, r.* EXCLUDE (response_id), upper(part.feed) AS data_id,
    try_cast(part.dated AS DATE) AS data_date, part.batch AS _batch_id, 'active_fires' AS _source_system,
    try_cast(part.ingested AS DATE) AS _batch_date
FROM uploads u JOIN fire_records r ON r.response_id = u.response_id
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT outcome, object_key AS _source_file FROM uploads WHERE outcome <> 'loaded'
