-- uses: vessel_legs, region_boxes
WITH voyages AS (
    SELECT *, count(*) FILTER (gap_s > 12 * 3600) OVER (PARTITION BY vessel_id ORDER BY step) AS voyage FROM vessel_legs
), inside AS (
    SELECT *, step - row_number() OVER (PARTITION BY vessel_id, region_id ORDER BY step) AS steps_outside
    FROM voyages JOIN region_boxes ON lat >= south AND lat < north AND lon >= west AND lon < east
)
SELECT vessel_id, region_id, min(observed_at) AS entered_at, max(observed_at) AS last_seen_at,
    count(*) AS position_count, (epoch_us(last_seen_at) - epoch_us(entered_at)) / 1e6 AS duration_s
FROM inside
GROUP BY vessel_id, region_id, voyage, steps_outside
