-- uses: page_records
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, date) AS copies,
        try_cast(regexp_extract(date, '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS day,
        try_cast(regexp_extract(text_value, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS number
    FROM page_records
    WHERE source_system = 'economic_series'
)
SELECT if(grouping(series_id) = 1, 'all', 'series') AS level, series_id, count(*) AS row_count,
    count(DISTINCT batch_id) AS batch_count, count(DISTINCT series_id) AS series_count,
    min(day) AS earliest_date, max(day) AS latest_date,
    count(*) FILTER (text_value IS NULL) AS null_values,
    count(*) FILTER (text_value = '.') AS marker_values,
    count(number) AS numeric_values,
    count(*) FILTER (text_value <> '.' AND number IS NULL) AS other_values,
    count(DISTINCT (series_id, date)) FILTER (copies > 1) AS duplicate_keys
FROM records
GROUP BY ROLLUP (series_id)
