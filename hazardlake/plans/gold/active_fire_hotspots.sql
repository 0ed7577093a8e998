-- uses: detections_in_regions
WITH cells AS (
    SELECT region_id, cell, count(*) FILTER (is_active) AS detections, sum(frp) FILTER (is_active) AS frp_sum,
        max(detected_at) FILTER (is_active) AS last_detected_at, count(*) FILTER (NOT is_active) AS earlier_detections
    FROM (SELECT *, detected_at >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AS is_active FROM detections_in_regions)
    WHERE region_id IS NOT NULL AND detected_at < TIMESTAMPTZ '2024-03-11 00:00:00+00'
    GROUP BY ALL
)
SELECT region_id, (row_number() OVER (PARTITION BY region_id ORDER BY detections DESC, cell))::INT AS hotspot_rank,
    * EXCLUDE (region_id)
FROM cells
WHERE detections > 0
QUALIFY hotspot_rank <= 5
