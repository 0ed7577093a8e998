-- uses: clean_readings
SELECT station_id, metric, observed_at, value, station_kind, lat, lon FROM clean_readings WHERE value IS NOT NULL
