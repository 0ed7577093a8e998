-- uses: named_pages
WITH entries AS (
    SELECT response_id, 0 AS place,
        unnest(['source', 'name', 'batch_id', 'ingest_date', 'page', 'record_count', 'error_type', 'quarantined'])
            AS label,
        unnest([source_system, name, batch_id, ingest_date::TEXT, page_no::TEXT]
            || if(is_sound, [len(records)::TEXT, NULL, NULL], [NULL, 'payload_error', 'true'])) AS text
    FROM named_pages
    UNION ALL
    SELECT response_id, generate_subscripts(extra_metadata, 1),
        lower(unnest(extra_metadata).meta_name), unnest(extra_metadata).meta_text
    FROM named_pages
    WHERE is_sound
), winners AS (
    SELECT response_id, label || '=' || arg_max(text, place) AS entry
    FROM entries
    WHERE label IS NOT NULL AND text IS NOT NULL
    GROUP BY response_id, label
)
SELECT response_id,
    if(is_sound, 'api/' || path || '.ndjson', 'quarantine/stream/' || path || '_payload_error.json') AS object_key,
    if(is_sound, len(records), NULL) AS record_count,
    list(entry ORDER BY entry) AS metadata
FROM named_pages JOIN winners USING (response_id)
GROUP BY ALL
