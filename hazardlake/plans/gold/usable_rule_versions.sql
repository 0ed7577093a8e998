-- uses: region_boxes
-- Each version that can apply, with the box it is limited to; without a region that is the whole map.
SELECT DISTINCT alert_rule_id, row_version, threshold,
    upper(nullif(trim(station_id, ' '), '')) AS rule_station,
    lower(trim(metric, ' ')) AS rule_metric,
    lower(trim(direction, ' ')) AS direction,
    row_version = (SELECT max(row_version) FROM alert_rule_log WHERE alert_rule_id = v.alert_rule_id) AS is_current,
    coalesce(south, -999) AS south, coalesce(north, 999) AS north,
    coalesce(west, -999) AS west, coalesce(east, 999) AS east
FROM alert_rule_log v LEFT JOIN region_boxes b USING (region_id)
WHERE active AND NOT is_deleted AND isfinite(threshold) AND lower(trim(v.direction, ' ')) IN ('above', 'below')
    AND (v.region_id IS NULL OR b.region_id IS NOT NULL)
