-- uses: gauge_rating_curve
SELECT station_id, observed_at, h.value AS gauge_height, d.value AS discharge,
    if(h.value > 0, coefficient * pow(h.value, exponent), NULL) AS rated_discharge,
    coalesce(d.value, rated_discharge) AS filled_discharge,
    abs(d.value - rated_discharge) > 0.25 * rated_discharge AS is_suspect
FROM (SELECT * FROM measured_readings WHERE metric = 'gauge_height') h
FULL JOIN (SELECT * FROM measured_readings WHERE metric = 'discharge') d USING (station_id, observed_at)
LEFT JOIN gauge_rating_curve USING (station_id)
