-- uses: existing_rules
SELECT alert_rule_id, row_version, changed_at, region_id, region_name, station_id, metric,
    if(isfinite(threshold), threshold, NULL) AS threshold, direction, existing_rules.active
FROM existing_rules LEFT JOIN watch_region USING (region_id)
