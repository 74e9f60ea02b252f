WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time)
        + INTERVAL 60 SECOND AS after_pause
    FROM trailing_request_counts
    WHERE label = 1
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY src_ip ORDER BY event_time) AS episode
    FROM gaps
)
SELECT
    src_ip,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS packets,
    max(count) AS peak_count
FROM numbered
GROUP BY src_ip, episode
