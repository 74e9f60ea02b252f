WITH outcomes AS (
    SELECT *, url = '/vulnerable_login' AND status = 200 AS failed
    FROM structure_access_log
), runs AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY ip ORDER BY ingest_seq) AS run
    FROM outcomes
), streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY ip, run ORDER BY ingest_seq) AS count
    FROM runs
)
SELECT ingest_seq, ip, logs, count, CASE
    WHEN count >= 10 THEN 3
    WHEN status IN (403, 404, 405, 500) THEN 1
    WHEN referrer = '-' AND contains(url, '/profile') THEN 2
    ELSE 0
END AS label
FROM streaks
