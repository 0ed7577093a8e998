SELECT *,
    concat_ws(',',
        if(event_id IS NULL, 'missing_id', NULL),
        if(event_ts IS NULL, 'missing_time', NULL),
        if(event_ts > arrived_at, 'future_time', NULL),
        if(isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, NULL, 'bad_location')) AS faults
FROM (
    SELECT * REPLACE (
        upper(nullif(trim(event_id, ' '), '')) AS event_id,
        if(isfinite(magnitude), magnitude, NULL) AS magnitude,
        if(isfinite(depth_km), depth_km, NULL) AS depth_km)
    FROM quake_reports
)
