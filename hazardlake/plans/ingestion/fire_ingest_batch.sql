-- uses: fire_fetch_and_validate
WITH loaded AS (
    SELECT batch_id, sum(row_count) AS records, count(DISTINCT feed_token) AS satellites
    FROM routed_targets
    WHERE outcome = 'written'
    GROUP BY batch_id
)
SELECT batch_id, timezone('UTC', r.started_at)::DATE AS ingest_date, count(f.data_id) AS feed_count,
    coalesce(sum(f.written_count), 0)::BIGINT AS written_count,
    coalesce(sum(f.quarantined_count), 0)::BIGINT AS quarantined_count,
    coalesce(sum(f.error_count), 0)::BIGINT AS error_count,
    coalesce(max(records), 0)::BIGINT AS row_count,
    coalesce(max(satellites), 0) AS satellite_count,
    CASE WHEN sum(f.error_count + f.quarantined_count) > 0 THEN 'failed'
        WHEN sum(f.written_count) > 0 THEN 'passed'
        ELSE 'skipped'
    END AS verdict
FROM ingest_runs r LEFT JOIN fire_fetch_and_validate f USING (batch_id) LEFT JOIN loaded USING (batch_id)
WHERE r.outcomes IS NULL
GROUP BY batch_id, r.started_at
