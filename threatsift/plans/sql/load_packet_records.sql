WITH checked AS (
    SELECT *, CASE WHEN json_valid(message) THEN message END AS doc
    FROM packet_records
)
SELECT
    ingest_seq,
    capture_set,
    CASE WHEN regexp_full_match(doc ->> '$.timestamp', '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN capture_date + CAST(doc ->> '$.timestamp' AS TIME)
    END AS event_time,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS icmp_type,
    CASE WHEN json_type(doc, '$.src_ip') = 'VARCHAR' THEN doc ->> '$.src_ip' END AS src_ip,
    CASE WHEN json_type(doc, '$.dst_host') = 'VARCHAR' THEN doc ->> '$.dst_host' END AS dst_host,
    CASE WHEN json_type(doc, '$.src_host') = 'VARCHAR' THEN doc ->> '$.src_host' END AS src_host,
    CASE WHEN json_type(doc, '$.dst_ip') = 'VARCHAR' THEN doc ->> '$.dst_ip' END AS dst_ip,
    CASE WHEN regexp_full_match(doc ->> '$.id', '\d{1,9}') THEN CAST(doc ->> '$.id' AS BIGINT) END AS icmp_id,
    CASE WHEN regexp_full_match(doc ->> '$.seq', '\d{1,9}') THEN CAST(doc ->> '$.seq' AS BIGINT) END AS icmp_seq,
    CASE WHEN regexp_full_match(doc ->> '$.length', '\d{1,9}') THEN CAST(doc ->> '$.length' AS BIGINT) END AS length,
    CASE WHEN regexp_full_match(doc ->> '$.label', '\d{1,9}') THEN CAST(doc ->> '$.label' AS INTEGER) END AS label
FROM checked
WHERE json_type(doc) = 'OBJECT'
