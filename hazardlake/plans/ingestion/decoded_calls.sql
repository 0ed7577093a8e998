SELECT * EXCLUDE (body),
    coalesce(body, ''::BLOB) AS body,
    coalesce(http_status = 200, false) AS answered,
    regexp_replace(try(decode(coalesce(body, ''::BLOB))), '^\x{FEFF}', '') AS text,
    lower(coalesce(nullif(trim(regexp_replace(data_id, '[^A-Za-z0-9._-]+', '_', 'g'), '._-'), ''), 'unknown'))
        AS feed_token,
    timezone('UTC', requested_at)::DATE AS ingest_date,
    try_cast(regexp_extract(data_date, '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS iso_date,
    response_id = max(response_id) OVER (
        PARTITION BY batch_id, endpoint, data_id, if(endpoint = 'area', data_date, NULL)) AS is_last
FROM fire_responses
