WITH routed AS (
    SELECT corpus, label, CASE
        WHEN regexp_full_match(query_text,
            'SELECT \* FROM users WHERE id[\t-\r\x{85}\p{Z}]*=[\t-\r\x{85}\p{Z}]*\p{Nd}+')
            THEN 'Allowlisted'
        WHEN contains(query_text, '<') THEN 'XSS'
        WHEN contains(query_text, 'SELECT') OR contains(query_text, 'INSERT') THEN 'SQLi'
        ELSE 'Unknown'
    END AS route
    FROM clean_labelled_payloads
)
SELECT
    corpus,
    label,
    route,
    count(*) AS payloads,
    count(*) / sum(count(*)) OVER (PARTITION BY corpus, label) AS share,
    (label = 1 AND route <> 'SQLi') OR (label = 2 AND route <> 'XSS') AS missed
FROM routed
GROUP BY corpus, label, route
