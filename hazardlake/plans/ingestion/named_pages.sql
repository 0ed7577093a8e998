-- uses: judged_pages
SELECT *,
    coalesce(nullif(trim(regexp_replace(series_id, '[^A-Za-z0-9._-]+', '_', 'g'), '._-'), ''), 'unknown') AS name,
    source_system || '/ingest_date=' || ingest_date || '/' || batch_id || '/' || name
        || if(page_no IS NULL, '', printf('_page_%04d', page_no)) AS path
FROM judged_pages
WHERE answered AND regexp_matches(series_id, '[^ \t-\r]') AND coalesce(page_no, 0) >= 0
