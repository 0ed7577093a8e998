-- uses: judged_stream
SELECT DISTINCT q.message_id AS quake_message_id, p.message_id AS position_message_id,
    q.entity_id AS event_id, p.entity_id AS vessel_id,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(p.lat - q.lat) / 2), 2)
        + cos(radians(q.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - q.lon) / 2), 2)))) AS distance_km,
    (epoch_us(p.event_time) - epoch_us(q.event_time)) / 1e6 AS gap_s
FROM (SELECT *, floor(lat) + unnest([-1, 0, 1]) AS band FROM judged_stream) q
JOIN judged_stream p ON floor(p.lat) = q.band
WHERE q.is_timely AND q.source_system = 'earthquakes' AND q.magnitude >= 5
    AND p.is_timely AND p.source_system = 'vessel_positions'
    AND abs(gap_s) <= 3600 AND distance_km <= 100
