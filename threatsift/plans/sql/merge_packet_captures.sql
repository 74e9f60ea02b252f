SELECT
    ingest_seq,
    row_number() OVER (ORDER BY event_time, ingest_seq) AS place,
    capture_set,
    event_time,
    label,
    count(*) OVER (PARTITION BY label) AS label_rows
FROM load_packet_records
WHERE event_time IS NOT NULL
