-- uses: clean_detections
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY detected_at, lat, lon, data_id) AS node FROM clean_detections
), links AS MATERIALIZED (
    SELECT a.node, b.node AS neighbour
    FROM (SELECT *, floor(lat / 0.02) + unnest([-1, 0, 1]) AS band FROM nodes) a
    JOIN nodes b ON floor(b.lat / 0.02) = a.band
    WHERE abs(epoch_us(b.detected_at) - epoch_us(a.detected_at)) <= 48 * 3600e6
        AND 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 2
), reached AS (
    SELECT node, node AS origin FROM links GROUP BY node HAVING node = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (node) WHERE neighbour > origin
), members AS (
    SELECT node, min(origin) AS leader FROM reached GROUP BY node
)
SELECT f.detected_at AS first_detected_at, f.lat AS first_lat, f.lon AS first_lon, f.data_id AS first_data_id,
    count(*) AS detections, count(DISTINCT d.satellite) AS satellite_count, sum(d.frp) AS frp_sum,
    max(d.detected_at) AS last_detected_at, max(d.detected_at) >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AS is_active
FROM members JOIN nodes d USING (node) JOIN nodes f ON f.node = leader
GROUP BY ALL
