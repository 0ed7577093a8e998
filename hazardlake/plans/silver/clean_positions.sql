-- uses: judged_positions
SELECT DISTINCT ON (vessel_id, observed_at) *,
    least(floor(lat)::BIGINT + 90, 179) * 360 + (floor(lon)::BIGINT + 180) % 360 AS cell
FROM judged_positions
WHERE faults = ''
ORDER BY arrived_at DESC, message_id DESC
