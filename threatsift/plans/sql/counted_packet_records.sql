-- Labelled packets with their trailing request count within their own capture set.
WITH packets AS (
    SELECT * FROM load_packet_records WHERE src_ip IS NOT NULL AND event_time IS NOT NULL
)
SELECT p.capture_set, p.ingest_seq, p.label AS recorded_label, count(r.ingest_seq) AS count
FROM packets p
LEFT JOIN (SELECT * FROM packets WHERE icmp_type = 'request') r
    ON r.capture_set = p.capture_set
    AND r.src_ip = p.src_ip
    AND r.event_time >= p.event_time - INTERVAL 60 SECOND
    AND (r.event_time, r.ingest_seq) <= (p.event_time, p.ingest_seq)
GROUP BY ALL
