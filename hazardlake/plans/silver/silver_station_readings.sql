-- uses: clean_readings
SELECT station_id, metric, observed_at, station_kind, value, lat, lon, cell, message_id FROM clean_readings
