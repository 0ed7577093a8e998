-- uses: clean_detections
SELECT * EXCLUDE (_ingested_at, first_batch_date) FROM clean_detections
