-- uses: measured_readings
WITH steps AS (
    SELECT *, (value = lag(value) OVER series
        AND epoch_us(observed_at) - epoch_us(lag(observed_at) OVER series) <= 12 * 3.6e9) IS NOT TRUE AS starts_spell
    FROM measured_readings
    WINDOW series AS (PARTITION BY station_id, metric ORDER BY observed_at)
), spells AS (
    SELECT station_id, metric, value, min(observed_at) AS stuck_from, max(observed_at) AS stuck_until,
        count(*) AS reading_count
    FROM (SELECT *, count_if(starts_spell) OVER (PARTITION BY station_id, metric ORDER BY observed_at) AS spell FROM steps)
    GROUP BY station_id, metric, value, spell
)
SELECT station_id, metric, stuck_from,
    lead(stuck_from) OVER (PARTITION BY station_id, metric ORDER BY stuck_from) AS next_reading_at,
    value, reading_count, (epoch_us(stuck_until) - epoch_us(stuck_from)) / 3.6e9 AS stuck_hours
FROM spells
QUALIFY stuck_hours >= 24 AND reading_count >= 5
