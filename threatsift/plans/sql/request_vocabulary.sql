SELECT
    term,
    CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS term_rank,
    count(*) AS occurrences,
    count(DISTINCT ingest_seq) AS documents,
    ln((1 + (SELECT count(*) FROM structure_access_log)) / (1 + documents)) + 1 AS idf
FROM request_terms
GROUP BY term
QUALIFY term_rank <= 5000
