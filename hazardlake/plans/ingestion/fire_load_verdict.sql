WITH counted AS (
    SELECT batch_id, outcomes,
        coalesce(list_sum([o.written_count FOR o IN outcomes]), 0)::BIGINT AS written_count,
        coalesce(list_sum([o.quarantined_count FOR o IN outcomes]), 0)::BIGINT AS quarantined_count,
        coalesce(list_sum([o.error_count FOR o IN outcomes]), 0)::BIGINT AS error_count,
        (SELECT count(*) FROM fire_bronze WHERE _batch_id = batch_id) AS row_count,
        (SELECT count(DISTINCT data_id) FROM fire_bronze WHERE _batch_id = batch_id) AS satellite_count
    FROM ingest_runs
    WHERE outcomes IS NOT NULL
), judged AS (
    SELECT *,
        CASE WHEN written_count = 0 AND quarantined_count = 0 AND error_count = 0 THEN 'skipped'
            WHEN error_count > 0 OR quarantined_count > 0 THEN 'not_clean'
            WHEN row_count = 0 THEN 'no_rows'
            WHEN row_count < written_count THEN 'too_few_rows'
            ELSE 'passed'
        END AS finding
    FROM counted
)
SELECT * EXCLUDE (outcomes, finding),
    if(finding IN ('skipped', 'passed'), finding, 'failed') AS verdict,
    if(finding IN ('skipped', 'passed'), NULL, finding) AS reason,
    list_sort(list_distinct([o.data_id FOR o IN outcomes IF o.error_count > 0 OR o.quarantined_count > 0]))
        AS bad_feeds
FROM judged
