SELECT event_type, ingest_seq, CAST(event_time AS DATE) AS event_date, count, prediction, mitre_id
FROM enriched_detections
