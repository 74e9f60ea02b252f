WITH matched AS (
    SELECT ingest_seq, regexp_extract(
        message,
        '(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)) (.*)$',
        ['time', 'rest']
    ) AS g
    FROM spool_lines
    WHERE feed = 'mysql_log'
)
SELECT
    ingest_seq,
    coalesce(g.time <> '', false) AS parsed,
    CASE WHEN regexp_full_match(g.time,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN timezone('UTC', TRY_CAST(g.time AS TIMESTAMPTZ))
    END AS event_time,
    CASE WHEN parsed THEN g.rest END AS sql_query
FROM matched
