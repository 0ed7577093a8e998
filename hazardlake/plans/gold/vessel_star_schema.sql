-- uses: clean_positions
SELECT vessel_id, md5('vessel:' || vessel_id) AS vessel_key,
    last(vessel_name ORDER BY observed_at) FILTER (vessel_name IS NOT NULL) AS vessel_name,
    min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at,
    last(lat ORDER BY observed_at) AS last_lat, last(lon ORDER BY observed_at) AS last_lon,
    count(*) AS fact_rows, count(DISTINCT cell) AS cell_count
FROM clean_positions
GROUP BY vessel_id
