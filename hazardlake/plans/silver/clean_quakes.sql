-- uses: judged_quakes
SELECT DISTINCT ON (event_id) *,
    least(floor(lat)::BIGINT + 90, 179) * 360 + (floor(lon)::BIGINT + 180) % 360 AS cell
FROM judged_quakes
WHERE faults = ''
ORDER BY arrived_at DESC, message_id DESC
