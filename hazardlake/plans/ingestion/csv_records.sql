-- uses: decoded_calls
-- Cuts each text into fields with their terminators, then numbers the records by counting line ends.
-- An oversized area body is rejected for its size alone, so only its header is of interest.
WITH texts AS (
    SELECT response_id,
        if(endpoint = 'area' AND octet_length(body) > 20971520, regexp_extract(text, '^[^\r\n]*[\r\n]?'), text) AS text
    FROM decoded_calls
), cut AS (
    SELECT response_id,
        [p FOR p IN regexp_extract_all(text, '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,|\r\n|\n|\r|$)') IF p <> ''] AS pieces
    FROM texts
), pieces AS (
    SELECT response_id, generate_subscripts(pieces, 1) AS place,
        regexp_extract(unnest(pieces), '^(?:(")((?:[^"]|"")*)"?)?([^,\r\n]*)(,?)', ['mark', 'quoted', 'plain', 'comma'])
            AS piece
    FROM cut
), numbered AS (
    SELECT *, 1 + count(*) FILTER (piece.comma = '') OVER (
        PARTITION BY response_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM pieces
)
SELECT response_id, record_no,
    CASE WHEN bool_and(piece.mark || piece.plain || piece.comma = '') THEN []
        ELSE list(replace(piece.quoted, '""', '"') || piece.plain ORDER BY place)
            || if(bool_and(piece.comma = ','), [''], [])
    END AS fields
FROM numbered
GROUP BY response_id, record_no
