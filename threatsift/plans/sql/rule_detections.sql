SELECT
    'nginx_log' AS event_type,
    ingest_seq,
    event_time,
    labelled.ip AS source_ip,
    message AS log_entry,
    count,
    ['normal', 'suspicious status', 'bypass', 'brute force'][label + 1] AS prediction
FROM label_requests_with_streaks labelled
JOIN structure_access_log USING (ingest_seq)
JOIN access_lines USING (ingest_seq)
UNION ALL
SELECT 'mysql_log', ingest_seq, event_time, NULL, message, NULL, prediction
FROM signature_statement_verdicts
JOIN query_lines USING (ingest_seq)
UNION ALL
SELECT
    'firewall_log', ingest_seq, event_time, src_ip, message, count,
    if(label = 1, 'Denial of Service', 'normal')
FROM trailing_request_counts
JOIN icmp_lines USING (ingest_seq)
