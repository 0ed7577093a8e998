-- uses: all_observations, region_boxes
WITH counted AS (
    SELECT *, timezone('UTC', seen_at)::DATE AS kpi_date
    FROM all_observations
    WHERE kind IN ('detection', 'position') OR (kind = 'quake' AND measure >= 5) OR (kind = 'update' AND measure >= 2)
), placed AS (
    SELECT c.*, region_id
    FROM counted c JOIN region_boxes ON lat >= south AND lat < north AND lon >= west AND lon < east
), levels AS (
    SELECT 'region_day' AS level, * FROM placed
    UNION ALL SELECT 'region', * REPLACE (NULL AS kpi_date) FROM placed
    UNION ALL SELECT DISTINCT 'day', * REPLACE (NULL AS region_id) FROM placed
)
SELECT level, region_id, kpi_date,
    count(*) FILTER (kind = 'detection') AS fire_detections,
    sum(measure) FILTER (kind = 'detection') AS frp_sum,
    count(*) FILTER (kind = 'quake') AS significant_quakes,
    count(DISTINCT entity_id) FILTER (kind = 'position') AS vessels,
    count(DISTINCT entity_id) FILTER (kind = 'update') AS alerted_disasters
FROM levels
GROUP BY ALL
