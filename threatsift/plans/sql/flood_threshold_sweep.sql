SELECT
    capture_set,
    threshold,
    count(*) FILTER (count >= threshold AND recorded_label = 1) AS tp,
    count(*) FILTER (count >= threshold AND recorded_label = 0) AS fp,
    count(*) FILTER (count < threshold AND recorded_label = 1) AS fn,
    count(*) FILTER (count < threshold AND recorded_label = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall
FROM (SELECT *, unnest([25, 50, 100, 200, 400]) AS threshold FROM counted_packet_records)
WHERE recorded_label IN (0, 1)
GROUP BY capture_set, threshold
