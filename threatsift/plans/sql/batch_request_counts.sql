WITH packets AS (
    SELECT *, max(event_time) OVER (ORDER BY ingest_seq) AS window_end
    FROM unpack_relay_packets
    WHERE event_time IS NOT NULL
)
SELECT
    p.ingest_seq,
    p.pos,
    p.src_ip,
    p.event_time,
    p.window_end,
    count(r.ingest_seq) AS count,
    CAST(count(r.ingest_seq) >= 100 AS INTEGER) AS label
FROM packets p
LEFT JOIN (SELECT * FROM packets WHERE icmp_type = 'request') r
    ON r.src_ip = p.src_ip
    AND r.ingest_seq <= p.ingest_seq
    AND r.event_time >= p.window_end - INTERVAL 60 SECOND
GROUP BY ALL
