-- uses: judged_windows
SELECT batch_id, data_id, max_date, (ingest_date - max_date)::INT AS lag_days, lag_days > 3 AS is_late
FROM judged_windows
WHERE is_last AND reason IS NULL
