SELECT event_type, ingest_seq, event_time, source_ip, prediction, mitre_id, log_entry
FROM enriched_detections
WHERE is_threat
    AND event_time >= TIMESTAMP '2025-02-28'
    AND event_time < TIMESTAMP '2025-03-04'
    AND regexp_matches(log_entry, '[uU][sS][eE][rR]')
