WITH calls AS (
    SELECT 'active_fires/' || endpoint AS api, requested_at, http_status, latency_ms FROM fire_responses
    UNION ALL SELECT source_system, requested_at, http_status, latency_ms FROM json_pages
), daily AS (
    SELECT api, timezone('UTC', requested_at)::DATE AS request_date, count(*) AS request_count,
        count(*) FILTER (http_status IS DISTINCT FROM 200) AS error_count,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies,
        max(requested_at) FILTER (http_status = 200) AS success_at
    FROM calls
    GROUP BY ALL
)
SELECT api, request_date, request_count, error_count, error_count / request_count AS error_rate,
    list_avg(latencies) AS mean_latency_ms,
    latencies[(len(latencies) * 50 + 99) // 100] AS p50_latency_ms,
    latencies[(len(latencies) * 95 + 99) // 100] AS p95_latency_ms,
    max(success_at) OVER (PARTITION BY api ORDER BY request_date) AS last_success_at
FROM daily
