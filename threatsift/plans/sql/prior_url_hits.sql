WITH entries AS (
    SELECT
        ingest_seq,
        message[11:] AS entry,
        string_split(entry, if(contains(entry, '|'), '|', ' ')) AS fields
    FROM relay_lines
    WHERE starts_with(message, 'nginx_log|')
)
SELECT
    ingest_seq,
    fields[1] AS ip,
    fields[3] AS url,
    fields[4] AS status,
    array_to_string(fields[1:6], ' ') AS logs,
    row_number() OVER pair - 1 AS prior,
    row_number() OVER pair AS count
FROM entries
WHERE len(fields) >= 6
WINDOW pair AS (PARTITION BY fields[1], fields[3] ORDER BY ingest_seq)
