-- uses: positions_near_quakes
SELECT DISTINCT ON (event_id) event_id, vessel_id, observed_at, gap_s, distance_km
FROM clean_quakes LEFT JOIN positions_near_quakes USING (event_id)
ORDER BY abs(gap_s), observed_at, vessel_id
