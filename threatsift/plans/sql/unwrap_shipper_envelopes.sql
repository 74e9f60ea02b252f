WITH checked AS (
    SELECT event_id, CASE WHEN json_valid(envelope) THEN envelope END AS doc
    FROM shipper_events
)
SELECT
    event_id,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_valid,
    CASE WHEN regexp_full_match(doc ->> '$."@timestamp"',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN timezone('UTC', TRY_CAST(doc ->> '$."@timestamp"' AS TIMESTAMPTZ))
    END AS shipped_at,
    CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message' END AS message,
    CASE WHEN json_type(doc, '$.log.file.path') = 'VARCHAR' THEN doc ->> '$.log.file.path' END AS file_path
FROM checked
