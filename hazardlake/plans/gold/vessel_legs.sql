-- uses: clean_positions
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vessel_id ORDER BY observed_at) AS step FROM clean_positions
)
SELECT p.*, (epoch_us(p.observed_at) - epoch_us(b.observed_at)) / 1e6 AS gap_s,
    if(b.step IS NULL, NULL, 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(p.lat - b.lat) / 2), 2)
        + cos(radians(b.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - b.lon) / 2), 2))))) AS km
FROM numbered p LEFT JOIN numbered b ON b.vessel_id = p.vessel_id AND b.step = p.step - 1
