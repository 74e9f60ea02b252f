WITH entries AS (
    SELECT ingest_seq, timezone('UTC', received_at) AS received, message[14:] AS entry
    FROM relay_lines
    WHERE starts_with(message, 'firewall_log|')
), lists AS (
    SELECT *, CASE WHEN json_valid(entry) THEN
        CASE json_type(entry) WHEN 'ARRAY' THEN json_extract(entry, '$[*]') ELSE [json(entry)] END
    END AS docs
    FROM entries
), packets AS (
    SELECT ingest_seq, received, unnest(docs) AS doc, generate_subscripts(docs, 1) - 1 AS pos
    FROM lists
), timed AS (
    SELECT *,
    CASE WHEN regexp_full_match(doc ->> '$.timestamp', '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN CAST(received AS DATE) + CAST(doc ->> '$.timestamp' AS TIME)
    END AS same_day
    FROM packets
)
SELECT
    ingest_seq,
    CAST(pos AS INTEGER) AS pos,
    if(same_day > received + INTERVAL 12 HOUR, same_day - INTERVAL 1 DAY, same_day) AS event_time,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS icmp_type,
    CASE WHEN json_type(doc, '$.src_ip') = 'VARCHAR' THEN doc ->> '$.src_ip' END AS src_ip,
    CASE WHEN json_type(doc, '$.dst_host') = 'VARCHAR' THEN doc ->> '$.dst_host' END AS dst_host,
    CASE WHEN regexp_full_match(doc ->> '$.id', '\d{1,9}') THEN CAST(doc ->> '$.id' AS BIGINT) END AS icmp_id,
    CASE WHEN regexp_full_match(doc ->> '$.seq', '\d{1,9}') THEN CAST(doc ->> '$.seq' AS BIGINT) END AS icmp_seq,
    CASE WHEN regexp_full_match(doc ->> '$.length', '\d{1,9}') THEN CAST(doc ->> '$.length' AS BIGINT) END AS length
FROM timed
WHERE src_ip IS NOT NULL
