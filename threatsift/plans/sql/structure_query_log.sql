WITH matched AS (
    SELECT ingest_seq, regexp_extract(
        message, '(\S+T\S+Z)\s+(\d+)\s+(\S+)\s+([^\r\n]*)', ['time', 'thread', 'command', 'rest']
    ) AS g
    FROM query_lines
)
SELECT
    ingest_seq,
    g.time AS time_text,
    CASE WHEN regexp_full_match(g.time,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN timezone('UTC', TRY_CAST(g.time AS TIMESTAMPTZ))
    END AS event_time,
    TRY_CAST(g.thread AS BIGINT) AS thread_id,
    g.command,
    g.rest AS query_or_message,
    g.command = 'Query' AS is_statement
FROM matched
WHERE g.time <> ''
