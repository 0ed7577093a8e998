-- uses: clean_updates, region_boxes
WITH latest AS (
    SELECT DISTINCT ON (event_id) *, count(*) OVER (PARTITION BY event_id) AS update_count
    FROM clean_updates
    ORDER BY updated_at DESC
), peaks AS (
    SELECT DISTINCT ON (event_id) event_id, alert_level AS peak_level, updated_at AS peak_reached_at
    FROM clean_updates
    ORDER BY list_position(['red', 'orange', 'green'], alert_level), updated_at
)
SELECT event_id, event_type, country, event_ts, alert_level, is_active,
    list_sort(list_distinct(list(region_id))) AS region_ids,
    peak_level, peak_reached_at, update_count, updated_at AS last_updated_at
FROM latest JOIN peaks USING (event_id)
LEFT JOIN region_boxes ON lat >= south AND lat < north AND lon >= west AND lon < east
GROUP BY ALL
