-- One row per field of each well-formed payload, and one with a null name for the payload itself.
-- DuckDB has no XML parser: items are matched as flat elements with the predefined entities.
WITH messages AS (
    SELECT DISTINCT * FROM stream_messages
), objects AS (
    SELECT message_id, if(json_valid(payload), payload, NULL) AS document
    FROM messages
    WHERE source_system <> 'disaster_alerts' AND json_type(document) = 'OBJECT'
), members AS (
    SELECT message_id, unnest(json_keys(document) || [NULL]) AS name, unnest(json_extract(document, '$.*')) AS member
    FROM objects
), children AS (
    SELECT message_id, unnest(regexp_extract_all(payload, '<(\w+)>([^<]*)</', 1) || [NULL]) AS name,
        unnest(regexp_extract_all(payload, '<(\w+)>([^<]*)</', 2)) AS escaped
    FROM messages
    WHERE source_system = 'disaster_alerts'
        AND regexp_full_match(payload, '\s*<item>(\s*<\w+>[^<]*</\w+>|\s*<\w+ ?/>)*\s*</item>\s*')
), fields AS (
    SELECT message_id, name, if(json_type(member) = 'VARCHAR', member ->> '$', NULL) AS text,
        if(json_type(member) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(member ->> '$' AS DOUBLE), NULL) AS number
    FROM members
    UNION ALL
    SELECT message_id, name,
        escaped.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&'),
        try_cast(regexp_extract(escaped, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE)
    FROM children
)
SELECT *, nullif(trim(text, ' '), '') AS tidy,
    try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.]\d+)?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
        AS instant
FROM fields
