WITH matched AS (
    SELECT ingest_seq, corpus, regexp_extract(
        message, '^("(?:[^"]|"")*"|[^,"\r\n]*),(\d{1,9})$', ['field', 'label']
    ) AS g
    FROM payload_records
)
SELECT
    min(ingest_seq) AS ingest_seq,
    corpus,
    if(starts_with(g.field, '"'), replace(g.field[2:-2], '""', '"'), g.field) AS query_text,
    TRY_CAST(g.label AS INTEGER) AS label,
    count(*) AS copies
FROM matched
WHERE query_text <> ''
GROUP BY ALL
