WITH commands AS (
    SELECT parsed.*, log_host FROM structure_query_log parsed JOIN query_lines USING (ingest_seq)
),
attacks AS (
    SELECT ingest_seq, verdicts.event_time, prediction, log_host, thread_id
    FROM signature_statement_verdicts verdicts
    JOIN commands USING (ingest_seq)
    WHERE prediction <> 'Normal'
),
openers AS (
    SELECT a.ingest_seq, c.ingest_seq AS connect_seq, c.event_time AS connected_at,
        regexp_extract(c.query_or_message, '^([^@\t-\r ]*)@([^\t-\r ]+)', ['account', 'host']) AS g
    FROM attacks a
    JOIN commands c USING (log_host, thread_id)
    WHERE c.command = 'Connect' AND c.event_time <= a.event_time AND NOT EXISTS (
        SELECT 1 FROM commands q
        WHERE q.command = 'Quit' AND q.log_host = a.log_host AND q.thread_id = a.thread_id
            AND q.event_time > c.event_time AND q.event_time < a.event_time
    )
    QUALIFY row_number() OVER (PARTITION BY a.ingest_seq ORDER BY c.event_time DESC, c.ingest_seq) = 1
)
SELECT
    attacks.*,
    connect_seq,
    connected_at,
    CASE WHEN g.host <> '' THEN g.account END AS account,
    nullif(g.host, '') AS client_host
FROM attacks
LEFT JOIN openers USING (ingest_seq)
