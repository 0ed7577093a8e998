-- uses: measured_readings
WITH scored AS (
    SELECT station_id, metric, observed_at, value,
        count(value) OVER week AS baseline_count, avg(value) OVER week AS baseline_mean,
        if(baseline_count >= 5 AND min(value) OVER week < max(value) OVER week,
            (value - baseline_mean) / stddev_samp(value) OVER week, NULL) AS z
    FROM measured_readings
    WINDOW week AS (
        PARTITION BY station_id, metric ORDER BY epoch_us(observed_at)
        RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (z), if(abs(z) < 0.000001, 0, z) AS z_score, round(abs(z), 6) >= 3 AS is_anomaly FROM scored
