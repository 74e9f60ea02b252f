WITH hits AS (
    SELECT *, row_number() OVER (PARTITION BY ip, url ORDER BY ingest_seq) - 1 AS prior
    FROM structure_access_log
)
SELECT
    ingest_seq,
    count AS streak,
    prior,
    label,
    CASE
        WHEN prior >= 10 THEN 3
        WHEN status IN (403, 404, 405, 500) THEN 1
        WHEN referrer = '-' AND contains(url, '/profile') THEN 2
        ELSE 0
    END AS served_label,
    label <> served_label AS differs
FROM hits
JOIN label_requests_with_streaks USING (ingest_seq)
