-- uses: existing_rules, clean_readings
WITH children AS (
    SELECT 'bronze_file' AS relationship, _source_file AS missing_key FROM fire_bronze
    WHERE _source_file NOT IN (SELECT object_key FROM raw_objects)
    UNION ALL
    SELECT 'bronze_run', _batch_id FROM fire_bronze WHERE _batch_id NOT IN (SELECT batch_id FROM ingest_runs)
    UNION ALL
    SELECT 'response_run', batch_id FROM fire_responses WHERE batch_id NOT IN (SELECT batch_id FROM ingest_runs)
    UNION ALL
    SELECT 'rule_region', region_id::TEXT FROM existing_rules
    WHERE region_id NOT IN (SELECT region_id FROM watch_region)
    UNION ALL
    SELECT 'rule_station', upper(nullif(trim(station_id, ' '), '')) AS station FROM existing_rules
    WHERE station NOT IN (SELECT station_id FROM clean_readings)
)
SELECT relationship, missing_key, count(*) AS child_rows FROM children WHERE missing_key IS NOT NULL GROUP BY ALL
