-- uses: judged_areas
SELECT header,
    list_sort([name FOR name IN names IF NOT list_contains(header, name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN header IF NOT list_contains(names, name)])) AS added_columns,
    CASE WHEN len(missing_columns) = 14 THEN 'unrelated'
        WHEN missing_columns = [] AND added_columns = [] THEN 'reordered'
        ELSE 'changed'
    END AS drift,
    count(*) AS file_count, count(DISTINCT data_id) AS feed_count,
    min(requested_at) AS first_seen_at, max(requested_at) AS last_seen_at
FROM judged_areas JOIN expected_header ON header <> names
WHERE answered
GROUP BY header, names
