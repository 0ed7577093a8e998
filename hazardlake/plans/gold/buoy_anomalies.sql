-- uses: rolling_baseline, lowest_ceilings, clean_positions
WITH anomalies AS (
    SELECT station_id, metric, observed_at, r.value, baseline_mean, z_score, coalesce(c.z_limit, 3) AS z_limit, lat, lon
    FROM measured_readings r JOIN rolling_baseline USING (station_id, metric, observed_at)
    LEFT JOIN lowest_ceilings c USING (station_id, metric, observed_at)
    WHERE station_kind = 'buoy' AND round(abs(z_score), 6) >= coalesce(c.z_limit, 3)
), nearby AS (
    SELECT station_id, metric, b.observed_at, vessel_id
    FROM (SELECT *, floor(lat) + unnest([-1, 0, 1]) AS band FROM anomalies) b
    JOIN clean_positions p ON floor(p.lat) = b.band
    WHERE abs(epoch_us(p.observed_at) - epoch_us(b.observed_at)) <= 3600e6
        AND 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(p.lat - b.lat) / 2), 2)
            + cos(radians(b.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - b.lon) / 2), 2)))) <= 100
)
SELECT a.* EXCLUDE (lat, lon), count(DISTINCT vessel_id) AS vessel_count,
    list_sort(list_distinct(list(vessel_id))) AS vessel_ids
FROM anomalies a LEFT JOIN nearby USING (station_id, metric, observed_at)
GROUP BY ALL
