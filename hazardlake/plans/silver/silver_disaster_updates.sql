-- uses: clean_updates
SELECT event_id, updated_at, event_type, alert_level, event_ts, lat, lon, cell,
    country, magnitude, is_active, summary, message_id
FROM clean_updates
