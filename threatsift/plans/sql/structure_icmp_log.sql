SELECT
    ingest_seq,
    icmp_type,
    g IS NOT NULL AS parsed,
    CASE WHEN regexp_full_match(g.clock, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN if(g.day = '', capture_date, TRY_CAST(g.day AS DATE)) + CAST(g.clock AS TIME)
    END AS event_time,
    g.src AS src_ip,
    g.dst AS dst_host,
    TRY_CAST(g.id AS BIGINT) AS icmp_id,
    TRY_CAST(g.seq AS BIGINT) AS icmp_seq,
    TRY_CAST(g.length AS BIGINT) AS length
FROM capture_line_fields
