-- uses: clean_quakes
SELECT event_id, q.event_ts, q.lat, q.lon, q.magnitude, q.depth_km, q.cell, q.message_id,
    count(DISTINCT r.message_id) AS report_count, min(r.arrived_at) AS first_arrived_at
FROM clean_quakes q JOIN judged_quakes r USING (event_id)
WHERE r.faults = ''
GROUP BY ALL
