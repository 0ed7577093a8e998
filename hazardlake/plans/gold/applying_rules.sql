-- uses: measured_readings, usable_rule_versions
SELECT *, if(direction = 'above', value >= threshold, value <= threshold) AS is_breached
FROM measured_readings JOIN usable_rule_versions ON lat >= south AND lat < north AND lon >= west AND lon < east
WHERE coalesce(rule_station, station_id) = station_id
