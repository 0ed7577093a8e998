-- uses: lowest_ceilings
WITH heights AS (
    SELECT station_id, observed_at, value, coalesce(value >= threshold, false) AS in_flood
    FROM measured_readings LEFT JOIN lowest_ceilings USING (station_id, metric, observed_at)
    WHERE metric = 'gauge_height'
), numbered AS (
    SELECT *, count(*) FILTER (NOT in_flood) OVER w AS episode, lead(observed_at) OVER w AS next_at
    FROM heights
    WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT station_id, min(observed_at) AS started_at, last(next_at ORDER BY observed_at) AS ended_at,
    count(*) AS reading_count, max(value) AS peak_height, first(observed_at ORDER BY value DESC, observed_at) AS peak_at
FROM numbered
WHERE in_flood
GROUP BY station_id, episode
