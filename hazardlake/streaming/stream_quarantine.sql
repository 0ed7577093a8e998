-- uses: judged_stream
SELECT message_id, source_system, arrived_at, payload, rejection_reason
FROM judged_stream
WHERE rejection_reason IS NOT NULL
