-- uses: applying_rules
SELECT station_id, metric, observed_at, alert_rule_id, row_version, threshold, value
FROM applying_rules a
WHERE rule_metric = metric AND is_breached AND row_version = (
    SELECT max(row_version) FROM alert_rule_log WHERE alert_rule_id = a.alert_rule_id AND changed_at <= a.observed_at)
