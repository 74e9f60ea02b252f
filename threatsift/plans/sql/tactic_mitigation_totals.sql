WITH mapped AS (
    SELECT * FROM enriched_detections WHERE mitre_id <> 'Unknown'
)
SELECT
    kind,
    item,
    count(*) AS events,
    count(DISTINCT mitre_id) AS techniques,
    count(DISTINCT source_ip) AS sources
FROM (
    SELECT *, 'tactic' AS kind, unnest(string_split(mitre_tactics, ', ')) AS item FROM mapped
    UNION ALL
    SELECT *, 'mitigation', unnest(string_split(mitre_mitigations_id, ', ')) FROM mapped
)
GROUP BY ALL
