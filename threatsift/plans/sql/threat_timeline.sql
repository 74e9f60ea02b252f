WITH hourly AS (
    SELECT
        date_trunc('hour', event_time) AS hour_start,
        event_type,
        prediction,
        mitre_id,
        count(*) AS events,
        count(DISTINCT source_ip) AS sources
    FROM enriched_detections
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY hour_start, event_type) AS share
FROM hourly
QUALIFY mitre_id IS NOT NULL
