-- uses: payload_fields
WITH layouts(source_system, id_field, time_field) AS (
    VALUES ('vessel_positions', 'vessel_id', 'observed_at'), ('earthquakes', 'event_id', 'event_ts'),
        ('water_gauges', 'station_id', 'observed_at'), ('ocean_buoys', 'station_id', 'observed_at'),
        ('disaster_alerts', 'event_id', 'updated_at')
), payloads AS (
    SELECT message_id, true AS is_well_formed,
        upper(max(tidy) FILTER (name = id_field)) AS entity_id,
        max(instant) FILTER (name = time_field) AS event_time,
        max(instant) FILTER (name = 'event_ts') AS event_ts,
        bool_or(tidy = 'true') FILTER (name = 'is_active' AND tidy IN ('true', 'false')) AS is_active,
        max(number) FILTER (name = 'lat') AS lat,
        max(number) FILTER (name = 'lon') AS lon,
        max(number) FILTER (name = 'speed_knots') AS speed_knots,
        max(number) FILTER (name = 'magnitude') AS magnitude,
        max(tidy) FILTER (name = 'vessel_name') AS vessel_name,
        max(tidy) FILTER (name = 'value_text') AS value_text,
        lower(max(tidy) FILTER (name = 'metric')) AS metric,
        lower(max(tidy) FILTER (name = 'alert_level')) AS alert_level
    FROM payload_fields JOIN stream_messages USING (message_id) JOIN layouts USING (source_system)
    GROUP BY message_id
)
SELECT *,
    nullif(try_cast(regexp_extract(value_text, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE), -999999) AS value,
    (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay_s,
    CASE WHEN id_field IS NULL THEN 'unknown_source'
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN is_well_formed IS NULL THEN 'malformed'
        WHEN entity_id IS NULL OR event_time IS NULL OR (id_field = 'station_id' AND metric IS NULL)
            THEN 'missing_field'
    END AS rejection_reason,
    rejection_reason IS NULL AND delay_s >= 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        AND (id_field <> 'station_id' OR metric IN ('gauge_height', 'discharge', 'wave_height', 'pressure'))
        AND (source_system <> 'disaster_alerts' OR alert_level IN ('green', 'orange', 'red')) AS is_valid,
    is_valid AND delay_s <= 24 * 3600 AS is_timely
FROM stream_messages LEFT JOIN layouts USING (source_system) LEFT JOIN payloads USING (message_id)
