-- The dashboard's panels for a store that holds the rule detections.
WITH mapped_items AS (
    SELECT 'technique' AS panel, mitre_id AS item, mitre_id FROM mapped_techniques
    UNION ALL SELECT 'technique', 'Unknown', 'Unknown'
    UNION ALL SELECT 'tactic', unnest(string_split(mitre_tactics, ', ')), mitre_id FROM mapped_techniques
    UNION ALL
    SELECT 'mitigation', unnest(string_split(mitre_mitigations_id, ', ')), mitre_id FROM mapped_techniques
),
listed AS (
    SELECT 'feed' AS panel, event_type AS item, * FROM enriched_detections
    UNION ALL SELECT 'hour', strftime(event_time, '%Y-%m-%dT%H'), * FROM enriched_detections
    UNION ALL SELECT 'source', source_ip, * FROM enriched_detections
    UNION ALL SELECT panel, item, d.* FROM mapped_items LEFT JOIN enriched_detections d USING (mitre_id)
)
SELECT
    panel,
    item,
    if(panel IN ('feed', 'hour', 'source'), count(*), (SELECT count(*) FROM enriched_detections)) AS events,
    count(*) FILTER (is_threat) AS threats,
    count(DISTINCT source_ip) FILTER (is_threat) AS sources,
    min(event_time) FILTER (is_threat) AS first_seen,
    max(event_time) FILTER (is_threat) AS last_seen
FROM listed
WHERE item IS NOT NULL
GROUP BY panel, item
