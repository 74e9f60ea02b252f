SELECT
    ingest_seq,
    g IS NOT NULL AS parsed,
    CASE WHEN regexp_full_match(g.time,
            '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800)')
        THEN timezone('UTC', try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z'))
    END AS event_time,
    g.ip AS client_ip,
    g.method,
    g.url,
    g.version AS http_version,
    CAST(g.status AS INTEGER) AS status_code,
    TRY_CAST(g.size AS BIGINT) AS response_size,
    g.referrer,
    g.agent AS user_agent
FROM flat_web_fields
