WITH packets AS (
    SELECT * FROM structure_icmp_log WHERE event_time IS NOT NULL
)
SELECT
    p.ingest_seq,
    p.event_time,
    p.src_ip,
    p.icmp_type,
    count(r.ingest_seq) AS count,
    CAST(count(r.ingest_seq) >= 100 AS INTEGER) AS label
FROM packets p
LEFT JOIN (SELECT * FROM packets WHERE icmp_type = 'request') r
    ON r.src_ip = p.src_ip
    AND r.event_time >= p.event_time - INTERVAL 60 SECOND
    AND (r.event_time, r.ingest_seq) <= (p.event_time, p.ingest_seq)
GROUP BY ALL
