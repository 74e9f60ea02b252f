SELECT event_type, ingest_seq, CAST(event_time AS DATE) AS event_date, prediction, COLUMNS('^mitre_')
FROM enriched_detections
