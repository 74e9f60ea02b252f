WITH outcomes AS (
    SELECT
        *,
        url = '/vulnerable_login' AND status = 200 AS failed,
        lead(url = '/vulnerable_login' AND status = 302, 1, false) OVER client AS next_succeeds,
        row_number() OVER client AS place
    FROM structure_access_log
    WINDOW client AS (PARTITION BY ip ORDER BY ingest_seq)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY ip ORDER BY ingest_seq) AS run
    FROM outcomes
    WHERE failed
)
SELECT
    min(ingest_seq) AS first_seq,
    max(ingest_seq) AS last_seq,
    ip,
    count(*) AS attempts,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    bool_or(next_succeeds) AS succeeded
FROM failures
GROUP BY ip, run
HAVING attempts >= 10
