-- uses: decoded_calls
WITH calls AS (
    SELECT 'fire_responses' AS table_name, response_id, batch_id, data_id AS id,
        endpoint = 'area' AND coalesce(day_range, 0) NOT BETWEEN 1 AND 5 AS bad_day_range,
        endpoint = 'area' AND data_date IS NOT NULL AND iso_date IS NULL AS bad_date,
        false AS bad_page
    FROM decoded_calls
    UNION ALL
    SELECT 'json_pages', response_id, batch_id, series_id, false, false, page_no < 0 FROM json_pages
)
SELECT table_name, response_id,
    concat_ws(',',
        if(regexp_full_match(batch_id, '[ \t-\r]*'), 'blank_batch', NULL),
        if(regexp_full_match(id, '[ \t-\r]*'), 'blank_id', NULL),
        if(bad_day_range, 'bad_day_range', NULL),
        if(bad_date, 'bad_date', NULL),
        if(bad_page, 'bad_page', NULL)) AS faults
FROM calls
WHERE faults <> ''
