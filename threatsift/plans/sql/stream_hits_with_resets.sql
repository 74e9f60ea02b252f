WITH entries AS (
    SELECT ingest_seq, ip, url, (
        SELECT CAST(count(DISTINCT reset_at) AS INTEGER)
        FROM counter_resets
        WHERE reset_at <= received_at
    ) AS epoch
    FROM prior_url_hits
    JOIN relay_lines USING (ingest_seq)
)
SELECT *, row_number() OVER counter - 1 AS prior, row_number() OVER counter AS count
FROM entries
WINDOW counter AS (PARTITION BY ip, url, epoch ORDER BY ingest_seq)
