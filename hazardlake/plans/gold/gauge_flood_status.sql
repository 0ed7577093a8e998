-- uses: gauge_rate_of_change, lowest_ceilings
WITH latest AS (
    SELECT DISTINCT ON (station_id, metric) *
    FROM gauge_rate_of_change
    WHERE observed_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
    ORDER BY observed_at DESC
)
SELECT h.station_id, h.observed_at, h.value AS gauge_height, d.value AS discharge, h.change_per_hour AS rise_per_hour,
    threshold, rise_limit, h.value - threshold AS margin,
    CASE WHEN threshold IS NULL THEN 'no_rule'
        WHEN h.value >= threshold THEN 'above'
        WHEN h.value >= 0.9::DOUBLE * threshold THEN 'near'
        WHEN h.change_per_hour >= rise_limit THEN 'rising_fast'
        ELSE 'normal'
    END AS flood_status
FROM latest h LEFT JOIN lowest_ceilings USING (station_id, metric, observed_at)
LEFT JOIN latest d ON d.station_id = h.station_id AND d.metric = 'discharge'
WHERE h.metric = 'gauge_height'
