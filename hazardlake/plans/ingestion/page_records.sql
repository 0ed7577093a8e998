-- uses: judged_pages
SELECT * EXCLUDE (record),
    record ->> '$.date' AS date, record ->> '$.country_id' AS country_id, record ->> '$.year' AS year,
    if(json_type(record, '$.value') = 'VARCHAR', record ->> '$.value', NULL) AS text_value,
    if(json_type(record, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(record ->> '$.value' AS DOUBLE), NULL)
        AS number_value
FROM (
    SELECT response_id, source_system, batch_id, series_id, requested_at, ingest_date,
        unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no
    FROM judged_pages
    WHERE is_sound
)
