-- uses: csv_records
WITH shapes AS (
    SELECT response_id, count(*) AS records,
        any_value(fields) FILTER (record_no = 1) AS header,
        any_value(fields) FILTER (record_no = 2) AS line,
        try_cast(regexp_extract(line[2], '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS oldest,
        try_cast(regexp_extract(line[3], '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS newest
    FROM csv_records
    GROUP BY response_id
)
SELECT *,
    CASE WHEN NOT answered THEN 'unanswered'
        WHEN text IS NULL THEN 'encoding'
        WHEN header IS DISTINCT FROM ['data_id', 'min_date', 'max_date'] THEN 'header'
        WHEN len(line) IS DISTINCT FROM 3 THEN 'missing_row'
        WHEN records > 2 THEN 'extra_row'
        WHEN line[1] <> data_id THEN 'id_mismatch'
        WHEN oldest IS NULL OR newest IS NULL THEN 'bad_date'
    END AS reason,
    if(reason IS NULL, oldest, NULL) AS min_date,
    if(reason IS NULL, newest, NULL) AS max_date
FROM decoded_calls LEFT JOIN shapes USING (response_id)
WHERE endpoint = 'availability'
