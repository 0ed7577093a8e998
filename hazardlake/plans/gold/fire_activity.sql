-- uses: detections_in_regions
WITH daily AS (
    SELECT region_id, timezone('UTC', detected_at)::DATE AS activity_date, region_name, count(*) AS detections,
        count(*) FILTER (confidence = 'h') AS high_confidence, count(DISTINCT satellite) AS satellite_count,
        sum(frp) AS frp_sum, avg(frp) AS frp_mean
    FROM detections_in_regions
    GROUP BY ALL
)
SELECT d.*, d.detections - coalesce(p.detections, 0) AS change_from_previous_day,
    d.activity_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-10' AS is_active
FROM daily d
LEFT JOIN daily p ON p.region_id IS NOT DISTINCT FROM d.region_id AND p.activity_date = d.activity_date - 1
