-- Rule detections with the five technique columns.
SELECT
    detections.*,
    prediction NOT IN ('normal', 'Normal') AS is_threat,
    CASE WHEN is_threat THEN coalesce(t.mitre_id, 'Unknown') END AS mitre_id,
    CASE WHEN is_threat THEN coalesce(t.mitre_technique_name, 'Unknown') END AS mitre_technique_name,
    CASE WHEN is_threat THEN coalesce(t.mitre_tactics, 'Unknown') END AS mitre_tactics,
    CASE WHEN is_threat THEN coalesce(t.mitre_mitigations_id, 'N/A') END AS mitre_mitigations_id,
    CASE WHEN is_threat THEN coalesce(t.mitre_url, 'N/A') END AS mitre_url
FROM rule_detections detections
LEFT JOIN mapped_techniques t USING (prediction)
