-- uses: clean_readings
WITH stations AS (
    SELECT DISTINCT ON (station_kind, station_id) *
    FROM clean_readings
    ORDER BY observed_at DESC, arrived_at DESC, message_id DESC
)
SELECT station_kind, station_id, r.observed_at,
    max(r.value) FILTER (r.metric = 'gauge_height') AS gauge_height,
    max(r.value) FILTER (r.metric = 'discharge') AS discharge,
    max(r.value) FILTER (r.metric = 'wave_height') AS wave_height,
    max(r.value) FILTER (r.metric = 'pressure') AS pressure,
    s.station_name, s.lat AS station_lat, s.lon AS station_lon
FROM clean_readings r JOIN stations s USING (station_kind, station_id)
GROUP BY ALL
