WITH lines AS (
    SELECT 'access_lines' AS feed, log_host, received_at, message, event_time
    FROM access_lines LEFT JOIN structure_access_log USING (ingest_seq)
    UNION ALL
    SELECT 'query_lines', log_host, received_at, message, event_time
    FROM query_lines LEFT JOIN structure_query_log USING (ingest_seq)
    UNION ALL
    SELECT 'icmp_lines', log_host, received_at, message, event_time
    FROM icmp_lines LEFT JOIN structure_icmp_log USING (ingest_seq)
)
SELECT
    feed,
    coalesce(log_host, 'unknown') AS log_host,
    CAST(timezone('UTC', received_at) AS DATE) AS received_date,
    count(*) AS lines,
    count(*) - count(message) AS null_lines,
    count(event_time) AS usable,
    count(*) - count(event_time) AS rejected,
    count(*) FILTER (timezone('UTC', received_at) > event_time + INTERVAL 60 SECOND) AS late
FROM lines
GROUP BY 1, 2, 3
