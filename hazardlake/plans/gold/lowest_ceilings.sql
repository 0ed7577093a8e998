-- uses: applying_rules
SELECT station_id, metric, observed_at,
    min(threshold) FILTER (rule_metric = 'gauge_height') AS threshold,
    min(threshold) FILTER (rule_metric = 'gauge_rise') AS rise_limit,
    min(threshold) FILTER (rule_metric = 'buoy_z') AS z_limit
FROM applying_rules
WHERE is_current AND direction = 'above'
GROUP BY ALL
