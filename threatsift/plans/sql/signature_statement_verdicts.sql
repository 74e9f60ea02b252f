-- The two lists are the markup and the SQL injection signatures. Their Unicode classes are spelled
-- out for this dialect, in which word edges stay ASCII.
SELECT
    ingest_seq,
    event_time,
    route,
    CAST(CASE route
        WHEN 'XSS' THEN len(regexp_extract_all(lower(statement), replace(replace(concat_ws('|',
            '<script[^>]*?>.*?</script>',
            'javascript\s*:',
            'on\w+\s*=',
            $$<img[^>]*?on\w+\s*=\s*["'].*?["']$$,
            '<iframe[^>]*?>.*?</iframe>',
            '<svg[^>]*?>.*?</svg>',
            $$<a[^>]*?href\s*=\s*["']javascript:.*?["']$$,
            '<object.*?>.*?</object>',
            '<embed.*?>.*?</embed>',
            '<form.*?>.*?</form>',
            '&#[xX]?[0-9a-fA-F]+;',
            'alert\s*\(.*?\)',
            '<.*?alert\(.+?\);.*?>'
        ), '\s', '[\t-\r\x{85}\p{Z}]'), '\w', '[\pL\pN_]')))
        WHEN 'SQLi' THEN len(regexp_extract_all(statement, replace(concat_ws('|',
            '1\s*=\s*1\b',
            'OR\s+1\s*=\s*1\b',
            $$OR\s+'.*?'\s*=\s*'.*?'$$,
            'UNION\s+SELECT\b',
            '/\*.*?\*/',
            'DROP\s+.*\bTABLE\b'
        ), '\s', '[\t-\r\x{85}\p{Z}]')))
        ELSE 0
    END AS INTEGER) AS signature_hits,
    CASE
        WHEN signature_hits = 0 THEN 'Normal'
        WHEN route = 'XSS' THEN 'Cross-Site Scripting'
        ELSE 'SQL Injection'
    END AS prediction
FROM route_statements
