SELECT ip, date_trunc('minute', event_time) AS minute_start, count(*) AS logins
FROM structure_access_log
WHERE url = '/vulnerable_login'
GROUP BY ALL
HAVING logins > 10
