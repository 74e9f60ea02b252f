SELECT
    source_ip,
    CAST(row_number() OVER (ORDER BY count(*) DESC, source_ip) AS INTEGER) AS place,
    count(*) AS events,
    count(*) FILTER (prediction = 'suspicious status') AS suspicious,
    count(*) FILTER (prediction = 'bypass') AS bypass,
    count(*) FILTER (prediction = 'brute force') AS brute_force,
    count(*) FILTER (prediction = 'Denial of Service') AS flood,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM rule_detections
WHERE event_type <> 'mysql_log' AND prediction <> 'normal'
GROUP BY source_ip
QUALIFY place <= 20
