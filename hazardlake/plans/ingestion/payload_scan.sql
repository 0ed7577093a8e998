-- uses: decoded_calls
SELECT response_id, batch_id, data_id, data_date,
    CASE WHEN NOT answered THEN 'missing' WHEN octet_length(body) = 0 THEN 'empty' ELSE 'present' END AS state,
    if(answered, octet_length(body), NULL) AS size_bytes,
    if(answered, md5(body), NULL) AS md5
FROM decoded_calls
WHERE endpoint = 'area' AND is_last
