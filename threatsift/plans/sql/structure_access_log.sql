WITH matched AS (
    SELECT ingest_seq, regexp_extract(
        message,
        '^([\d.]+) - - \[([^\]]+)\] "([A-Z]+) ([^ ]+) HTTP/[^"]+" (\d{3}) (\d+) "([^"]*)" "([^"]+)"',
        ['ip', 'time', 'method', 'url', 'status', 'size', 'referrer', 'agent']
    ) AS g
    FROM access_lines
)
SELECT
    ingest_seq,
    g.ip,
    CASE WHEN regexp_full_match(g.time,
            '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800)')
        THEN timezone('UTC', try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z'))
    END AS event_time,
    g.method,
    g.url,
    TRY_CAST(g.status AS INTEGER) AS status,
    TRY_CAST(g.size AS BIGINT) AS size,
    g.referrer,
    g.agent AS user_agent,
    concat_ws(' ', g.ip, g.method, g.url, TRY_CAST(g.status AS INTEGER), g.size, g.referrer) AS logs
FROM matched
WHERE event_time IS NOT NULL
