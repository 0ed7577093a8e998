-- uses: clean_updates
WITH changes AS (
    SELECT *
    FROM clean_updates
    WINDOW w AS (PARTITION BY event_id ORDER BY updated_at)
    QUALIFY alert_level IS DISTINCT FROM lag(alert_level) OVER w OR is_active IS DISTINCT FROM lag(is_active) OVER w
)
SELECT event_id, (row_number() OVER v)::INT AS version_no, alert_level, is_active,
    updated_at AS valid_from, lead(updated_at) OVER v AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW v AS (PARTITION BY event_id ORDER BY updated_at)
