SELECT
    ingest_seq,
    event_time,
    query_or_message AS statement,
    CASE
        WHEN regexp_full_match(statement,
            'SELECT \* FROM users WHERE id[\t-\r\x{85}\p{Z}]*=[\t-\r\x{85}\p{Z}]*\p{Nd}+')
            THEN 'Allowlisted'
        WHEN contains(statement, '<') THEN 'XSS'
        WHEN contains(statement, 'SELECT') OR contains(statement, 'INSERT') THEN 'SQLi'
        ELSE 'Unknown'
    END AS route
FROM structure_query_log
WHERE is_statement
