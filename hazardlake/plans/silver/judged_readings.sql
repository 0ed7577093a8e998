SELECT *,
    if(metric IN ('gauge_height', 'discharge'), 'gauge', 'buoy') AS station_kind,
    nullif(try_cast(regexp_extract(value_text, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE), -999999) AS value,
    concat_ws(',',
        if(station_id IS NULL, 'missing_id', NULL),
        if(observed_at IS NULL, 'missing_time', NULL),
        if(observed_at > arrived_at, 'future_time', NULL),
        if(isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, NULL, 'bad_location'),
        if(metric IN ('gauge_height', 'discharge', 'wave_height', 'pressure'), NULL, 'bad_category')) AS faults
FROM (
    SELECT * REPLACE (
        upper(nullif(trim(station_id, ' '), '')) AS station_id,
        nullif(trim(station_name, ' '), '') AS station_name,
        lower(nullif(trim(metric, ' '), '')) AS metric)
    FROM station_readings
)
