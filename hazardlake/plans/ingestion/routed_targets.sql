-- uses: judged_windows, judged_areas, listed_fire_files
WITH feeds AS (
    SELECT w.batch_id, r.started_at, w.data_id, w.feed_token, w.min_date, w.max_date,
        least(greatest(coalesce(r.backfill_days, 0), 0), 7) AS days, unnest(range(7))::INT AS back
    FROM ingest_runs r JOIN judged_windows w USING (batch_id)
    WHERE r.outcomes IS NULL AND w.is_last AND w.reason IS NULL
), targets AS (
    SELECT f.batch_id, f.started_at, f.data_id, f.feed_token, f.max_date - f.back AS data_date,
        a.response_id, a.answered, a.reason, a.row_count
    FROM feeds f
    LEFT JOIN judged_areas a
        ON a.is_last AND a.batch_id = f.batch_id AND a.data_id = f.data_id AND a.iso_date = f.max_date - f.back
    WHERE (f.days = 0 AND f.back = 0) OR (f.back < f.days AND f.max_date - f.back >= f.min_date)
)
SELECT *,
    CASE WHEN feed_token || '_' || data_date || '.csv' IN (SELECT file_name FROM listed_fire_files) THEN 'skipped'
        WHEN bool_or(row_count > 0) OVER earlier THEN 'skipped'
        WHEN answered IS NOT TRUE THEN 'error'
        WHEN reason IS NOT NULL THEN 'quarantined'
        WHEN row_count = 0 THEN 'empty'
        ELSE 'written'
    END AS outcome
FROM targets
WINDOW earlier AS (
    PARTITION BY feed_token, data_date ORDER BY started_at, batch_id, data_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
