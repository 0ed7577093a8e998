-- uses: applying_rules
SELECT station_id, metric, observed_at, alert_rule_id, value, threshold, direction,
    if(direction = 'above', value - threshold, threshold - value) AS margin, is_breached
FROM applying_rules
WHERE is_current AND rule_metric = metric
