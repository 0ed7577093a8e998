-- uses: all_observations
SELECT cell, (cell // 360 - 90)::INT AS min_lat, (cell % 360 - 180)::INT AS min_lon,
    count(*) FILTER (kind = 'detection') AS detections,
    count(*) FILTER (kind = 'quake') AS quakes,
    count(*) FILTER (kind = 'position') AS positions,
    count(*) FILTER (kind = 'gauge') AS gauge_readings,
    count(*) FILTER (kind = 'buoy') AS buoy_readings,
    count(*) FILTER (kind = 'update') AS updates,
    count(DISTINCT kind)::INT AS source_count
FROM all_observations
GROUP BY ALL
