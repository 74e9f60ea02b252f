SELECT ingest_seq, ip, logs, CASE
    WHEN referrer = '-' AND regexp_matches(url, '/profile\?user_id=\d') THEN 2
    WHEN status IN (403, 404, 405, 500) THEN 1
    ELSE 0
END AS label
FROM structure_access_log
QUALIFY count(*) FILTER (url = '/vulnerable_login')
    OVER (PARTITION BY ip, date_trunc('minute', event_time)) <= 10
