WITH lists AS (
    SELECT ingest_seq, string_split(message[11:], ',') AS pieces
    FROM relay_lines
    WHERE starts_with(message, 'mysql_log|')
), stripped AS (
    SELECT
        ingest_seq,
        generate_subscripts(pieces, 1) AS place,
        regexp_replace(unnest(pieces), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS statement
    FROM lists
)
SELECT
    ingest_seq,
    CAST(row_number() OVER (PARTITION BY ingest_seq ORDER BY place) - 1 AS INTEGER) AS pos,
    statement,
    CASE
        WHEN regexp_full_match(statement,
            'SELECT \* FROM users WHERE id[\t-\r\x{85}\p{Z}]*=[\t-\r\x{85}\p{Z}]*\p{Nd}+')
            THEN 'Allowlisted'
        WHEN contains(statement, '<') THEN 'XSS'
        WHEN contains(statement, 'SELECT') OR contains(statement, 'INSERT') THEN 'SQLi'
        ELSE 'Unknown'
    END AS route
FROM stripped
WHERE statement <> ''
