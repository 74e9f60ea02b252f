WITH lines AS (
    SELECT ingest_seq, topic, decode(payload) AS line FROM topic_records
)
SELECT ingest_seq, topic, replace(replace(
    concat_ws(' ', g.a, g.b, g.c, g.d, g.e, g.f, g.g, g.h), chr(10), '\n'), chr(13), '\r'
) AS log_entry
FROM (
    SELECT *, regexp_extract(
        line,
        '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\S+) ([^"]+)" (\d{3}) (\d+) "([^"]*)" "([^"]+)"',
        ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']
    ) AS g
    FROM lines
    WHERE topic = 'nginx-logs'
)
UNION ALL
SELECT ingest_seq, topic, g.time || ' ' || g.rest
FROM (
    SELECT *, regexp_extract(
        line, '(\S+T\S+Z)\s+(\d+)\s+(\S+)\s+([^\r\n]*)', ['time', 'thread', 'command', 'rest']
    ) AS g
    FROM lines
    WHERE topic = 'mysql-logs'
)
WHERE g.command = 'Query'
