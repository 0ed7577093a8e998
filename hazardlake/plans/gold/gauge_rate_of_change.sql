-- uses: measured_readings
SELECT station_id, metric, observed_at, value, first_value(observed_at) OVER recent AS reference_at,
    (value - first_value(value) OVER recent) / ((epoch_us(observed_at) - epoch_us(reference_at)) / 3.6e9)
        AS change_per_hour
FROM measured_readings
WHERE station_kind = 'gauge'
WINDOW recent AS (
    PARTITION BY station_id, metric ORDER BY epoch_us(observed_at) RANGE BETWEEN 21600000000 PRECEDING AND 1 PRECEDING)
