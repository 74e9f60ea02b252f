SELECT
    'nginx_log' AS event_type,
    ingest_seq,
    concat_ws('|', event_type, g.ip, g.method, g.url, g.status, g.size, g.referrer, g.agent) AS message
FROM flat_web_fields
WHERE g IS NOT NULL
UNION ALL
SELECT 'mysql_log', ingest_seq, 'mysql_log|' || sql_query
FROM normalize_query_events
WHERE parsed
UNION ALL
SELECT 'firewall_log', ingest_seq, 'firewall_log|' || json_object(
    'timestamp', g.clock, 'dst_host', g.dst, 'id', g.id, 'length', g.length,
    'type', icmp_type, 'seq', g.seq, 'src_ip', g.src
)
FROM capture_line_fields
