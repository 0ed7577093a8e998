SELECT *
FROM (SELECT DISTINCT ON (alert_rule_id) * FROM alert_rule_log ORDER BY row_version DESC)
WHERE NOT is_deleted
