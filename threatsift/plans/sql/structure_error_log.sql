WITH pieces AS (
    SELECT
        ingest_seq,
        string_split(message, '#1:') AS sections,
        regexp_extract_all(sections[1], '[^\t-\r\x{85}\p{Z}]+') AS words
    FROM error_lines
)
SELECT
    ingest_seq,
    words[1] AS log_date,
    words[2] AS log_time,
    words[3] AS log_level,
    coalesce(words[4], 'N/A') AS event_number,
    CASE
        WHEN len(sections) > 1
            THEN regexp_replace(sections[2], '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
        WHEN len(words) > 4 THEN array_to_string(words[5:], ' ')
        ELSE 'N/A'
    END AS message,
    format('"{} {} {} {} #1: {}",', log_date, log_time, log_level, event_number, message) AS canonical
FROM pieces
WHERE len(words) >= CASE WHEN len(sections) > 1 THEN 4 ELSE 3 END
