-- The captured texts of each flattened web line as g, which is null on a miss.
SELECT ingest_seq, CASE WHEN groups.ip <> '' THEN groups END AS g
FROM (
    SELECT ingest_seq, regexp_extract(
        message,
        '(?s)^(\S+) (\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}) '
            || '(\w+) (/\S*) (\S+) (\d{3}) (\d+) (\S+) (.*)$',
        ['ip', 'time', 'method', 'url', 'version', 'status', 'size', 'referrer', 'agent']
    ) AS groups
    FROM spool_lines
    WHERE feed = 'nginx_log'
)
