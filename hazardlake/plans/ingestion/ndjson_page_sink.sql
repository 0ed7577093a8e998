-- uses: named_pages
SELECT DISTINCT ON (path) 'api/' || path || '.ndjson' AS object_key, response_id, len(records) AS record_count,
    list_sort(list_distinct(flatten([json_keys(r) FOR r IN records]))) AS field_names,
    len([t FOR t IN flatten([json_type(r, '$.*') FOR r IN records]) IF t = 'NULL']) AS null_fields
FROM named_pages
WHERE is_sound
ORDER BY response_id
