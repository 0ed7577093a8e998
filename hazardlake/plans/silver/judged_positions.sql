SELECT *,
    concat_ws(',',
        if(vessel_id IS NULL, 'missing_id', NULL),
        if(observed_at IS NULL, 'missing_time', NULL),
        if(observed_at > arrived_at, 'future_time', NULL),
        if(isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, NULL, 'bad_location')) AS faults
FROM (
    SELECT * REPLACE (
        upper(nullif(trim(vessel_id, ' '), '')) AS vessel_id,
        nullif(trim(vessel_name, ' '), '') AS vessel_name,
        if(isfinite(speed_knots), speed_knots, NULL) AS speed_knots)
    FROM vessel_positions
)
