-- uses: fire_load_verdict
WITH runs AS (
    SELECT unnest(list_distinct([o.data_id FOR o IN outcomes])) AS data_id, batch_id, started_at, finished_at,
        CASE WHEN finished_at IS NULL THEN 'running' WHEN verdict = 'failed' THEN 'failed' ELSE 'success' END AS status
    FROM ingest_runs JOIN fire_load_verdict USING (batch_id)
)
SELECT data_id, count(*) AS run_count, count(*) FILTER (status = 'failed') AS failed_runs,
    last(batch_id ORDER BY started_at, batch_id) AS latest_batch_id,
    last(status ORDER BY started_at, batch_id) AS latest_status,
    max(finished_at) FILTER (status = 'success') AS last_success_at
FROM runs
GROUP BY data_id
