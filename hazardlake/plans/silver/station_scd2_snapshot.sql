-- uses: clean_readings
WITH states AS (
    SELECT DISTINCT ON (station_id, observed_at) *
    FROM clean_readings
    WHERE station_name IS NOT NULL
    ORDER BY arrived_at DESC, message_id DESC
), changes AS (
    SELECT *
    FROM states
    QUALIFY (station_name, lat, lon)
        IS DISTINCT FROM lag((station_name, lat, lon)) OVER (PARTITION BY station_id ORDER BY observed_at)
)
SELECT station_id, observed_at AS valid_from,
    lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS valid_to,
    station_name, lat, lon, valid_to IS NULL AS is_current
FROM changes
