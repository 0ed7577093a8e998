-- uses: judged_stream
SELECT if(id_field IS NULL, 'unknown', source_system) AS source_system,
    timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS window_start,
    count(*) AS message_count, count(rejection_reason) AS rejected_count,
    max(event_time) FILTER (rejection_reason IS NULL) AS newest_event_time,
    avg(greatest(delay_s, 0)) FILTER (rejection_reason IS NULL) AS mean_delay_s,
    max(greatest(delay_s, 0)) FILTER (rejection_reason IS NULL) AS max_delay_s
FROM judged_stream
GROUP BY ALL
