-- uses: clean_detections, clean_quakes, clean_positions, clean_readings, clean_updates
SELECT 'detection' AS kind, data_id AS entity_id, detected_at AS seen_at, lat, lon, cell, frp AS measure
FROM clean_detections
UNION ALL SELECT 'quake', event_id, event_ts, lat, lon, cell, magnitude FROM clean_quakes
UNION ALL SELECT 'position', vessel_id, observed_at, lat, lon, cell, speed_knots FROM clean_positions
UNION ALL SELECT station_kind, station_id, observed_at, lat, lon, cell, value FROM clean_readings
UNION ALL SELECT 'update', event_id, updated_at, lat, lon, cell, list_position(['green', 'orange', 'red'], alert_level)
FROM clean_updates
