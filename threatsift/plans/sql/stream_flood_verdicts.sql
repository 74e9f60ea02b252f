WITH accepted AS (
    SELECT *
    FROM structure_icmp_log
    WHERE event_time IS NOT NULL
    QUALIFY event_time >= max(event_time) OVER (PARTITION BY src_ip ORDER BY ingest_seq)
        - INTERVAL 10 MINUTE
)
SELECT
    p.ingest_seq,
    p.event_time,
    p.src_ip,
    count(r.ingest_seq) AS count,
    if(count(r.ingest_seq) >= 100, 'Denial of Service', 'normal') AS prediction
FROM accepted p
LEFT JOIN (SELECT * FROM accepted WHERE icmp_type = 'request') r
    ON r.src_ip = p.src_ip
    AND r.ingest_seq <= p.ingest_seq
    AND r.event_time BETWEEN p.event_time - INTERVAL 60 SECOND AND p.event_time
GROUP BY ALL
