-- uses: current_updates, clean_quakes
WITH alerts AS (
    SELECT * FROM current_updates WHERE event_type = 'earthquake'
), matches AS (
    SELECT q.event_id AS quake, a.event_id AS alert, abs(epoch_us(q.event_ts) - epoch_us(a.event_ts)) AS gap
    FROM (SELECT *, floor(lat) + unnest([-1, 0, 1]) AS band FROM clean_quakes) q
    JOIN alerts a ON floor(a.lat) = q.band
    WHERE gap <= 60e6 AND round(abs(q.magnitude - a.magnitude), 6) <= 0.5
        AND 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(a.lat - q.lat) / 2), 2)
            + cos(radians(q.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - q.lon) / 2), 2)))) <= 100
    QUALIFY row_number() OVER (PARTITION BY quake ORDER BY gap, alert) = 1
        AND row_number() OVER (PARTITION BY alert ORDER BY gap, quake) = 1
)
SELECT q.event_id AS quake_id, a.event_id AS disaster_id,
    CASE WHEN quake_id IS NULL THEN 'alerts' WHEN disaster_id IS NULL THEN 'catalogue' ELSE 'both' END AS origin,
    coalesce(q.event_ts, a.event_ts) AS event_ts, coalesce(q.lat, a.lat) AS lat, coalesce(q.lon, a.lon) AS lon,
    if(quake_id IS NULL, a.magnitude, q.magnitude) AS magnitude, a.alert_level
FROM clean_quakes q LEFT JOIN matches ON quake = q.event_id FULL JOIN alerts a ON alert = a.event_id
