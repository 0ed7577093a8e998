-- uses: judged_detections
SELECT _source_system AS source_system, _source_file AS source_file, _batch_id AS batch_id,
    latitude, longitude, acq_date, acq_time, satellite, confidence, frp, faults AS rejection_reason
FROM judged_detections
WHERE faults <> ''
