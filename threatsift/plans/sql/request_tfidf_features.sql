WITH products AS (
    SELECT ingest_seq, term, count(*) * idf AS product
    FROM request_terms
    JOIN request_vocabulary USING (term)
    GROUP BY ingest_seq, term, idf
)
SELECT
    ingest_seq,
    term AS feature,
    product / sqrt(sum(product * product) OVER (PARTITION BY ingest_seq)) AS weight
FROM products
UNION ALL
SELECT ingest_seq, '#count', count FROM label_requests_with_streaks
