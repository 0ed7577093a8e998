WITH parsed AS (
    SELECT *, coalesce(http_status = 200, false) AS answered, timezone('UTC', requested_at)::DATE AS ingest_date,
        if(json_valid(body), body, NULL) AS page, json_extract(page, '$.records[*]') AS records,
        CASE source_system
            WHEN 'economic_series' THEN [r FOR r IN records IF json_type(r, '$.date') = 'VARCHAR']
            WHEN 'country_indicators' THEN
                [r FOR r IN records IF json_type(r, '$.country_id') = 'VARCHAR' AND json_type(r, '$.year') = 'VARCHAR']
        END AS complete
    FROM json_pages
)
SELECT * EXCLUDE (page, complete),
    coalesce(answered AND NOT list_contains(json_keys(page), 'error') AND json_type(page, '$.records') = 'ARRAY'
        AND len(complete) = len(records), false) AS is_sound
FROM parsed
