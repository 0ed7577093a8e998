-- uses: page_records
SELECT response_id, record_no, series_id, date, text_value AS value,
    batch_id AS _batch_id, source_system AS _source_system, ingest_date AS _batch_date
FROM page_records
WHERE source_system = 'economic_series'
