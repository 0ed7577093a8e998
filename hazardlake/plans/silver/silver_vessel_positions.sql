-- uses: clean_positions
SELECT vessel_id, observed_at, vessel_name, lat, lon, speed_knots, cell, message_id FROM clean_positions
