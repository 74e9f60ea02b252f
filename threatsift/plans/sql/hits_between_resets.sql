-- Hit counts when each reset applies from the first line that is received at or after it.
WITH clocked AS (
    SELECT ingest_seq, max(received_at) OVER (ORDER BY ingest_seq) AS latest FROM relay_lines
),
entries AS (
    SELECT ingest_seq, ip, url, (
        SELECT CAST(count(DISTINCT reset_at) AS INTEGER) FROM counter_resets WHERE reset_at <= latest
    ) AS resets
    FROM prior_url_hits
    JOIN clocked USING (ingest_seq)
)
SELECT *, row_number() OVER (PARTITION BY ip, url, resets ORDER BY ingest_seq) AS count
FROM entries
