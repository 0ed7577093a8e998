-- uses: judged_updates
SELECT DISTINCT ON (event_id, updated_at) *,
    least(floor(lat)::BIGINT + 90, 179) * 360 + (floor(lon)::BIGINT + 180) % 360 AS cell
FROM judged_updates
WHERE faults = ''
ORDER BY arrived_at DESC, message_id DESC
