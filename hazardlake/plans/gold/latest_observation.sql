-- uses: measured_readings
WITH midnights AS (
    SELECT timezone('UTC', unnest(generate_series(TIMESTAMP '2024-02-20', TIMESTAMP '2024-03-11', INTERVAL 1 DAY)))
        AS as_of
)
SELECT DISTINCT ON (station_id, metric, as_of) station_id, metric, as_of, observed_at, value,
    (epoch_us(as_of) - epoch_us(observed_at)) / 3.6e9 AS age_hours
FROM measured_readings JOIN midnights ON observed_at <= as_of
ORDER BY observed_at DESC
