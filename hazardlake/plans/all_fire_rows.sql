-- uses: routed_targets, fire_records
SELECT *, false AS is_new FROM fire_bronze
UNION ALL BY NAME
SELECT r.* EXCLUDE (response_id), upper(feed_token) AS data_id, TIMESTAMPTZ 'infinity' AS _ingested_at, true AS is_new
FROM routed_targets t JOIN fire_records r ON r.response_id = t.response_id
WHERE outcome = 'written'
