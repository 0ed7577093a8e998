-- uses: detections_in_regions
SELECT region_id, satellite, confidence, region_name, count(*) AS fact_rows,
    min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at,
    sum(frp) AS frp_sum, max(frp) AS frp_max
FROM detections_in_regions
GROUP BY ALL
