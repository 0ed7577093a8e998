SELECT *, split_part(object_key, '/', -1) AS file_name
FROM raw_objects
WHERE starts_with(object_key, 'api/active_fires/ingest_date=') AND ends_with(object_key, '.csv')
