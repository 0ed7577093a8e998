-- uses: routed_targets, fire_records, judged_detections, all_observations, alert_evaluation, existing_rules
WITH ingested AS (
    SELECT upper(feed_token) AS data_id,
        try_cast(regexp_extract(latitude, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(longitude, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS lon,
        try_cast(regexp_extract(frp, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS power,
        try_cast(regexp_extract(trim(acq_date, ' '), '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS acq_day,
        try_cast(regexp_extract(acq_time, '^ *([0-9]{1,4}) *$', 1) AS INT) AS clock,
        timezone('UTC', acq_day + to_minutes(clock // 100 * 60 + clock % 100)) AS detected_at,
        lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND acq_day IS NOT NULL AND clock < 2400
            AND clock % 100 < 60 AND upper(trim(satellite, ' ')) IN ('N', 'N20', 'N21')
            AND lower(trim(confidence, ' ')) IN ('l', 'n', 'h') AND coalesce(power, 0) >= 0 AS is_valid
    FROM routed_targets JOIN fire_records USING (response_id)
    WHERE outcome = 'written'
), bronze AS (
    SELECT data_id, lat, lon, detected_at, is_valid FROM ingested
    UNION ALL SELECT data_id, lat, lon, detected_at, faults = '' FROM judged_detections
), silver AS (
    SELECT DISTINCT * FROM bronze WHERE is_valid
)
SELECT 'bronze_fires' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver_fires', count(*) FROM silver
UNION ALL SELECT 'quarantine_fires', count(*) FROM bronze WHERE is_valid IS NOT TRUE
UNION ALL SELECT 'fact_fire_detection', count(*)
FROM silver LEFT JOIN region_boxes ON lat >= south AND lat < north AND lon >= west AND lon < east
UNION ALL SELECT 'silver_earthquakes', count(*) FROM clean_quakes
UNION ALL SELECT 'silver_vessel_positions', count(*) FROM clean_positions
UNION ALL SELECT 'silver_station_readings', count(*) FROM clean_readings
UNION ALL SELECT 'silver_disaster_updates', count(*) FROM clean_updates
UNION ALL SELECT 'dim_vessel', count(DISTINCT vessel_id) FROM clean_positions
UNION ALL SELECT 'dim_station', count(DISTINCT station_id) FROM clean_readings
UNION ALL SELECT 'dim_disaster_event', count(DISTINCT event_id) FROM clean_updates
UNION ALL SELECT 'dim_region', count(*) FROM watch_region
UNION ALL SELECT 'dim_alert_rule', count(*) FROM existing_rules
UNION ALL SELECT 'fact_alert_evaluation', count(*) FROM alert_evaluation
