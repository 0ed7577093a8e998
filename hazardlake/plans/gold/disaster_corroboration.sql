-- uses: current_updates, all_observations
WITH serious AS (
    SELECT * FROM current_updates WHERE is_active AND alert_level IN ('orange', 'red')
), nearby AS (
    SELECT e.event_id, kind, entity_id, measure,
        2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(o.lat - e.lat) / 2), 2)
            + cos(radians(e.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - e.lon) / 2), 2)))) AS km,
        abs(epoch_us(o.seen_at) - epoch_us(coalesce(e.event_ts, e.updated_at))) / 1e6 AS gap_s,
        e.event_type = 'earthquake' AND km <= 100 AND gap_s <= 60 AND round(abs(e.magnitude - measure), 6) <= 0.5
            AS is_same
    FROM (SELECT *, floor(lat / 2.5) + unnest([-1, 0, 1]) AS band FROM serious) e
    JOIN all_observations o ON floor(o.lat / 2.5) = e.band
    WHERE km <= 250 AND gap_s <= 24 * 3600
)
SELECT event_id, event_type, alert_level, country,
    (epoch_us(TIMESTAMPTZ '2024-03-11 00:00:00+00') - epoch_us(updated_at)) / 3.6e9 AS hours_since_update,
    count(*) FILTER (kind = 'quake' AND is_same) AS same_quake_count,
    count(*) FILTER (kind = 'quake' AND is_same IS NOT TRUE) AS quake_count,
    count(*) FILTER (kind = 'detection') AS fire_count,
    count(measure) FILTER (kind = 'gauge') AS gauge_count,
    count(measure) FILTER (kind = 'buoy') AS buoy_count,
    count(DISTINCT entity_id) FILTER (kind = 'position') AS vessel_count
FROM serious LEFT JOIN nearby USING (event_id)
GROUP BY ALL
