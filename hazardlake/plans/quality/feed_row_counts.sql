SELECT data_id, _batch_id, count(*) AS row_count, count(DISTINCT _source_file) AS file_count,
    max(_ingested_at) AS ingested_at,
    row_number() OVER (PARTITION BY data_id ORDER BY max(_ingested_at) DESC, _batch_id DESC) = 1 AS is_latest
FROM fire_bronze
GROUP BY data_id, _batch_id
