WITH entries AS (
    SELECT ingest_seq, ip, url, received_at, max(received_at) OVER (
        PARTITION BY ip ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS last_seen
    FROM prior_url_hits
    JOIN relay_lines USING (ingest_seq)
), visits AS (
    SELECT ingest_seq, ip, url, max(ingest_seq)
        FILTER (last_seen IS NULL OR received_at > last_seen + INTERVAL 1 HOUR)
        OVER (PARTITION BY ip ORDER BY ingest_seq) AS visit_seq
    FROM entries
)
SELECT *, row_number() OVER counter - 1 AS prior, row_number() OVER counter AS count
FROM visits
WINDOW counter AS (PARTITION BY visit_seq, url ORDER BY ingest_seq)
