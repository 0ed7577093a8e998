-- uses: judged_stream
WITH fresh AS (
    SELECT DISTINCT message_id, arrived_at, entity_id AS event_id, event_time AS updated_at, alert_level,
        list_position(['green', 'orange', 'red'], alert_level) AS severity
    FROM judged_stream
    WHERE is_valid AND source_system = 'disaster_alerts'
    QUALIFY event_time = max(event_time) OVER (PARTITION BY entity_id ORDER BY arrived_at, message_id)
)
SELECT message_id, event_id, updated_at, lag(alert_level) OVER w AS previous_level, alert_level,
    CASE WHEN previous_level IS NULL THEN 'new' WHEN severity > lag(severity) OVER w THEN 'raised' ELSE 'lowered' END
        AS change_kind
FROM fresh
WINDOW w AS (PARTITION BY event_id ORDER BY arrived_at, message_id)
QUALIFY previous_level IS DISTINCT FROM alert_level
