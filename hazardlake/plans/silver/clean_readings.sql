-- uses: judged_readings
SELECT DISTINCT ON (station_id, metric, observed_at) *,
    least(floor(lat)::BIGINT + 90, 179) * 360 + (floor(lon)::BIGINT + 180) % 360 AS cell
FROM judged_readings
WHERE faults = ''
ORDER BY arrived_at DESC, message_id DESC
