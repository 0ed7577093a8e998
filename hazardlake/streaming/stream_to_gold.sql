-- reads: vessel_positions = all_positions, quake_reports = all_quakes, disaster_updates = all_updates
-- uses: clean_quakes, clean_updates, clean_positions
WITH hazards AS (
    SELECT 'quake' AS hazard_kind, event_id, event_ts, lat, lon, magnitude, NULL AS alert_level, event_ts AS onset,
        100 AS radius_km, 1 AS hours
    FROM clean_quakes WHERE magnitude >= 5
    UNION ALL
    SELECT 'disaster', event_id, event_ts, lat, lon, magnitude, alert_level, coalesce(event_ts, updated_at), 250, 24
    FROM (SELECT DISTINCT ON (event_id) * FROM clean_updates ORDER BY updated_at DESC)
    WHERE is_active AND alert_level IN ('orange', 'red')
), nearby AS (
    SELECT hazard_kind, event_id, count(DISTINCT vessel_id) AS vessels
    FROM (SELECT *, floor(lat) + unnest(range(-3, 4)) AS band FROM hazards) h
    JOIN clean_positions p ON floor(p.lat) = h.band
    WHERE abs(epoch_us(observed_at) - epoch_us(onset)) <= hours * 3.6e9
        AND 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(p.lat - h.lat) / 2), 2)
            + cos(radians(h.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - h.lon) / 2), 2)))) <= radius_km
    GROUP BY ALL
)
SELECT hazard_kind, event_id, event_ts, lat, lon, magnitude, alert_level, coalesce(vessels, 0) AS vessel_count
FROM hazards LEFT JOIN nearby USING (hazard_kind, event_id)
