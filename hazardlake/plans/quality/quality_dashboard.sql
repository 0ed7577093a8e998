-- reads: vessel_positions = all_positions, quake_reports = all_quakes
-- reads: station_readings = all_readings, disaster_updates = all_updates
-- uses: quality_summary, quality_tests, judged_stream, fire_load_verdict
WITH tables(table_name, sla_hours, sources) AS (
    VALUES ('fire_bronze', 72, []), ('vessel_positions', 1, ['vessel_positions']), ('quake_reports', 6, ['earthquakes']),
        ('station_readings', 6, ['water_gauges', 'ocean_buoys']), ('disaster_updates', 24, ['disaster_alerts'])
), volumes AS (
    SELECT table_name, sum(ingested_rows) AS ingested, sum(rejected_rows) AS rejected, sum(rejected_files) AS files
    FROM quality_summary GROUP BY ALL
), streamed AS (
    SELECT table_name, count(rejection_reason) AS unsound, max(arrived_at) AS checkpoint_at
    FROM tables JOIN judged_stream ON list_contains(sources, source_system) GROUP BY ALL
), failures AS (
    SELECT table_name, list(test_name ORDER BY test_name) AS tests FROM quality_tests WHERE status = 'fail' GROUP BY ALL
), ages AS (
    SELECT table_name, min(epoch_us(TIMESTAMPTZ '2024-03-12 00:00:00Z') - epoch_us(event_time)) / 3.6e9 AS age_hours
    FROM (SELECT table_name, event_time, faults FROM judged_messages
        UNION ALL SELECT 'fire_bronze', detected_at, faults FROM judged_detections)
    WHERE faults = '' AND event_time <= TIMESTAMPTZ '2024-03-12 00:00:00Z'
    GROUP BY ALL
), runs AS (
    SELECT 'fire_bronze' AS table_name,
        last(CASE WHEN finished_at IS NULL THEN 'running' WHEN verdict = 'failed' THEN 'failed' ELSE 'success' END
            ORDER BY started_at, batch_id) AS latest_status,
        max(finished_at) FILTER (verdict <> 'failed') AS last_success_at
    FROM ingest_runs JOIN fire_load_verdict USING (batch_id)
), calls AS (
    SELECT 'fire_bronze' AS table_name, avg((http_status IS DISTINCT FROM 200)::INT) AS error_rate,
        avg(latency_ms) AS mean_latency_ms
    FROM fire_responses
)
SELECT table_name, coalesce(ingested, 0)::BIGINT AS ingested_rows, coalesce(rejected, 0)::BIGINT AS rejected_rows,
    (coalesce(files, 0) + coalesce(unsound, 0))::BIGINT AS quarantined_count, coalesce(tests, []) AS failed_tests,
    age_hours, coalesce(age_hours <= sla_hours, false) AS is_fresh, checkpoint_at, latest_status, last_success_at,
    error_rate, mean_latency_ms
FROM tables LEFT JOIN volumes USING (table_name) LEFT JOIN streamed USING (table_name)
LEFT JOIN failures USING (table_name) LEFT JOIN ages USING (table_name) LEFT JOIN runs USING (table_name)
LEFT JOIN calls USING (table_name)
