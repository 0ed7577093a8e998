-- uses: clean_detections
SELECT data_id, lat, lon, detected_at, confidence, frp, _batch_id, _ingested_at, first_batch_date
FROM clean_detections
