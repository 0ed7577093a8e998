-- uses: routed_targets
SELECT w.batch_id, w.data_id,
    if(count(*) FILTER (w.reason IS NOT NULL OR t.outcome = 'error') > 0, 'error', 'ok') AS status,
    w.min_date, w.max_date,
    coalesce(list(t.data_date ORDER BY t.data_date DESC) FILTER (t.outcome IS NOT NULL), []) AS target_dates,
    coalesce(list(t.data_date ORDER BY t.data_date DESC) FILTER (t.outcome = 'skipped'), []) AS skipped_dates,
    count(*) FILTER (t.outcome = 'written') AS written_count,
    count(*) FILTER (t.outcome = 'quarantined') AS quarantined_count,
    count(*) FILTER (w.reason IS NOT NULL OR t.outcome = 'error') AS error_count
FROM judged_windows w LEFT JOIN routed_targets t USING (batch_id, data_id)
WHERE w.is_last AND w.batch_id IN (SELECT batch_id FROM ingest_runs WHERE outcomes IS NULL)
GROUP BY w.batch_id, w.data_id, w.min_date, w.max_date
