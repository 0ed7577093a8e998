-- uses: measured_readings
SELECT station_id, count(*) AS pair_count,
    exp(regr_intercept(ln(d.value), ln(h.value))) AS coefficient,
    regr_slope(ln(d.value), ln(h.value)) AS exponent,
    regr_r2(ln(d.value), ln(h.value)) AS r_squared
FROM measured_readings h JOIN measured_readings d USING (station_id, observed_at)
WHERE h.metric = 'gauge_height' AND d.metric = 'discharge' AND h.value > 0 AND d.value > 0
GROUP BY station_id
HAVING count(*) >= 10 AND count(DISTINCT h.value) > 1 AND count(DISTINCT d.value) > 1
