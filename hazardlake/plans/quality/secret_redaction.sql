-- The key is the made-up one of the sample tables.
WITH feeds AS (
    SELECT batch_id, generate_subscripts(outcomes, 1) AS outcome_no, unnest(outcomes).errors AS errors FROM ingest_runs
), texts AS (
    SELECT 'run_error' AS origin, batch_id AS row_key, outcome_no, generate_subscripts(errors, 1) AS error_no,
        unnest(errors) AS text
    FROM feeds
    UNION ALL SELECT 'fire_url', response_id::TEXT, 0, 0, url FROM fire_responses
    UNION ALL SELECT 'page_url', response_id::TEXT, 0, 0, url FROM json_pages
    UNION ALL SELECT 'page_body', response_id::TEXT, 0, 0, body FROM json_pages
)
SELECT origin, row_key, outcome_no::INT AS outcome_no, error_no::INT AS error_no,
    (len(string_split(text, 'fake.key+42')) - 1)::INT AS occurrences, replace(text, 'fake.key+42', '***') AS redacted
FROM texts
WHERE contains(text, 'fake.key+42')
