-- One row per occurrence of a word or word pair in a request, stop words removed.
WITH words AS (
    SELECT ingest_seq, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT ingest_seq, regexp_extract_all(lower(logs), '[\pL\pN_]{2,}') AS tokens
        FROM structure_access_log
    )
), kept AS (
    SELECT *, lead(word) OVER (PARTITION BY ingest_seq ORDER BY place) AS next_word
    FROM words ANTI JOIN stop_words USING (word)
)
SELECT ingest_seq, word AS term FROM kept
UNION ALL
SELECT ingest_seq, word || ' ' || next_word FROM kept WHERE next_word IS NOT NULL
