-- uses: judged_windows, listed_fire_files
WITH days AS (
    SELECT *, unnest(range(7))::INT AS days_back
    FROM (SELECT DISTINCT ON (data_id) * FROM judged_windows WHERE reason IS NULL ORDER BY response_id DESC)
)
SELECT data_id, max_date - days_back AS data_date, days_back,
    CASE WHEN max_date - days_back < min_date THEN 'outside_window'
        WHEN feed_token || '_' || (max_date - days_back) || '.csv' IN (SELECT file_name FROM listed_fire_files)
            THEN 'stored'
        ELSE 'fetch'
    END AS action
FROM days
