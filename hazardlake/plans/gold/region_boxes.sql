-- A region that crosses 180 degrees becomes two boxes, so that containment is a plain range test.
WITH usable AS (
    SELECT *
    FROM watch_region
    WHERE active AND isfinite(min_lat) AND isfinite(max_lat) AND isfinite(min_lon) AND isfinite(max_lon)
)
SELECT region_id, region_name, min_lat AS south, max_lat AS north,
    min_lon AS west, if(min_lon > max_lon, 'inf'::DOUBLE, max_lon) AS east
FROM usable
UNION ALL
SELECT region_id, region_name, min_lat, max_lat, '-inf'::DOUBLE, max_lon FROM usable WHERE min_lon > max_lon
