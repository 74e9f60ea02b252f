WITH verdicts AS (
    SELECT event_type, event_time, prediction FROM rule_detections WHERE event_type <> 'firewall_log'
    UNION ALL
    SELECT 'firewall_log', event_time, prediction FROM stream_flood_verdicts
)
SELECT
    date_trunc('hour', event_time) AS hour_start,
    event_type,
    prediction,
    CASE WHEN lower(prediction) <> 'normal' THEN coalesce(t.mitre_id, 'Unknown') END AS mitre_id,
    count(*) AS events,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM verdicts
LEFT JOIN mapped_techniques t USING (prediction)
WHERE event_time IS NOT NULL
GROUP BY ALL
