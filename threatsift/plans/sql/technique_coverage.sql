SELECT t.*, count(d.ingest_seq) AS detections
FROM mapped_techniques t
LEFT JOIN rule_detections d USING (prediction)
GROUP BY ALL
