-- uses: judged_stream
SELECT message_id, source_system, arrived_at, entity_id, event_time, lat, lon,
    timezone('UTC', arrived_at)::DATE AS _batch_date
FROM judged_stream
WHERE rejection_reason IS NULL
