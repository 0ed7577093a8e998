-- uses: clean_quakes, clean_positions
SELECT q.event_id, p.vessel_id, p.observed_at,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(p.lat - q.lat) / 2), 2)
        + cos(radians(q.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - q.lon) / 2), 2)))) AS distance_km,
    (epoch_us(p.observed_at) - epoch_us(q.event_ts)) / 1e6 AS gap_s
FROM (SELECT *, floor(lat) + unnest([-1, 0, 1]) AS band FROM clean_quakes) q
JOIN clean_positions p ON floor(p.lat) = q.band
WHERE abs(gap_s) <= 6 * 3600 AND distance_km <= 100
