-- uses: judged_stream, usable_rule_versions
SELECT DISTINCT message_id, alert_rule_id, entity_id AS station_id, metric, event_time AS observed_at,
    value, threshold, direction
FROM judged_stream
JOIN usable_rule_versions ON rule_metric = metric AND lat >= south AND lat < north AND lon >= west AND lon < east
WHERE is_timely AND source_system IN ('water_gauges', 'ocean_buoys')
    AND is_current AND coalesce(rule_station, entity_id) = entity_id
    AND if(direction = 'above', value >= threshold, value <= threshold)
