SELECT
    event_type,
    prediction,
    mitre_id,
    mitre_technique_name,
    count(*) AS events,
    count(DISTINCT source_ip) AS sources,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM enriched_detections
GROUP BY ALL
