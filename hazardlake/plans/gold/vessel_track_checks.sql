-- uses: vessel_legs
SELECT vessel_id, timezone('UTC', observed_at)::DATE AS track_date, count(*) AS position_count,
    count(*) FILTER (is_jump) AS jump_count, count(*) FILTER (gap_s > 12 * 3600) AS silence_count,
    max(gap_s) AS longest_gap_s, coalesce(sum(km) FILTER (NOT is_jump), 0) AS distance_km
FROM (SELECT *, km > 5 AND km / (gap_s / 3600) > 110 AS is_jump FROM vessel_legs)
GROUP BY ALL
