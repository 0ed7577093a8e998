-- uses: csv_records, expected_header
WITH shapes AS (
    SELECT response_id, count(*) - 1 AS data_records,
        any_value(fields) FILTER (record_no = 1) AS header,
        min(record_no) FILTER (len(fields) <> 14) AS ragged_row,
        arg_min(len(fields), record_no) FILTER (len(fields) <> 14) AS ragged_width
    FROM csv_records
    GROUP BY response_id
)
SELECT * EXCLUDE (names),
    CASE WHEN NOT answered THEN 'unanswered'
        WHEN octet_length(body) > 20971520 THEN 'too_large'
        WHEN text = '' THEN 'empty'
        WHEN text IS NULL THEN 'encoding'
        WHEN e.names IS NULL THEN 'header'
        WHEN ragged_row IS NOT NULL THEN 'row_width'
    END AS reason,
    if(reason IS NULL, data_records, NULL) AS row_count
FROM decoded_calls LEFT JOIN shapes USING (response_id) LEFT JOIN expected_header e ON e.names = header
WHERE endpoint = 'area'
