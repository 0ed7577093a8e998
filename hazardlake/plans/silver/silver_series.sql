-- uses: page_records
WITH shaped AS (
    SELECT * REPLACE ('' AS country_id), date AS period_text,
        try_cast(regexp_extract(text_value, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS value
    FROM page_records
    WHERE source_system = 'economic_series'
    UNION ALL
    SELECT *, year || '-01-01', number_value FROM page_records WHERE source_system = 'country_indicators'
)
SELECT source_system, series_id, country_id,
    try_cast(regexp_extract(period_text, '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS period,
    last(value ORDER BY requested_at, response_id, record_no) AS value,
    last(batch_id ORDER BY requested_at, response_id, record_no) AS _batch_id,
    count(*) AS version_count
FROM shaped
WHERE period IS NOT NULL
GROUP BY ALL
