SELECT
    classes.label,
    class_name,
    count(*) FILTER (three.label = 0) AS as_normal,
    count(*) FILTER (three.label = 1) AS as_suspicious,
    count(*) FILTER (three.label = 2) AS as_bypass,
    count(four.label) - count(three.label) AS removed
FROM (VALUES (0, 'normal'), (1, 'suspicious status'), (2, 'bypass'), (3, 'brute force'))
    classes (label, class_name)
LEFT JOIN label_requests_with_streaks four ON four.label = classes.label
LEFT JOIN label_requests_without_bursts three ON three.ingest_seq = four.ingest_seq
GROUP BY ALL
