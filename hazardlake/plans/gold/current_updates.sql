-- uses: clean_updates
SELECT DISTINCT ON (event_id) *
FROM clean_updates
WHERE updated_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
ORDER BY updated_at DESC
