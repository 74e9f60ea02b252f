WITH split AS (
    SELECT
        ingest_seq,
        nullif(strpos(message, '|'), 0) AS pipe,
        nullif(left(message, pipe - 1), '') AS event_type,
        nullif(substr(message, pipe + 1), '') AS log_entry,
        len(string_split(log_entry, if(contains(log_entry, '|'), '|', ' '))) AS fields,
        CASE WHEN json_valid(log_entry) THEN json_type(log_entry) END AS json_kind
    FROM relay_lines
)
SELECT
    ingest_seq,
    event_type,
    log_entry,
    CASE
        WHEN pipe IS NULL OR (event_type = 'nginx_log' AND coalesce(fields, 0) < 6)
            THEN '_grokparsefailure'
        WHEN event_type = 'firewall_log' AND coalesce(json_kind, '') NOT IN ('OBJECT', 'ARRAY')
            THEN 'missing_parsed_data'
    END AS tag,
    CASE WHEN tag = 'missing_parsed_data' THEN 'No parsed data available' END AS error,
    log_entry IS NOT NULL AS stored
FROM split
