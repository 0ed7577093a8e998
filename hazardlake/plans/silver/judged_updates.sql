SELECT *,
    concat_ws(',',
        if(event_id IS NULL, 'missing_id', NULL),
        if(updated_at IS NULL, 'missing_time', NULL),
        if(updated_at > arrived_at, 'future_time', NULL),
        if(isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, NULL, 'bad_location'),
        if(alert_level IN ('green', 'orange', 'red'), NULL, 'bad_category')) AS faults
FROM (
    SELECT * REPLACE (
        upper(nullif(trim(event_id, ' '), '')) AS event_id,
        lower(nullif(trim(event_type, ' '), '')) AS event_type,
        lower(nullif(trim(alert_level, ' '), '')) AS alert_level,
        nullif(trim(country, ' '), '') AS country,
        nullif(trim(summary, ' '), '') AS summary,
        if(isfinite(magnitude), magnitude, NULL) AS magnitude)
    FROM disaster_updates
)
