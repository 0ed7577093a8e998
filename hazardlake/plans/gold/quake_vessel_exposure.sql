-- uses: event_vessel_proximity
SELECT event_id, event_ts, lat, lon, magnitude, depth_km,
    event_ts > TIMESTAMPTZ '2024-03-08 00:00:00+00' AND event_ts <= TIMESTAMPTZ '2024-03-11 00:00:00+00' AS is_recent,
    count(vessel_id) AS position_count, count(DISTINCT vessel_id) AS vessel_count, min(abs(gap_s)) AS nearest_gap_s
FROM clean_quakes LEFT JOIN event_vessel_proximity USING (event_id)
WHERE magnitude >= 5
GROUP BY ALL
