WITH counts AS (
    SELECT
        code,
        count(*) FILTER (label = code) AS support,
        count(*) FILTER (served_label = code) AS predicted,
        count(*) FILTER (NOT differs) AS correct
    FROM (SELECT *, unnest(list_distinct([label, served_label])) AS code FROM served_count_skew)
    GROUP BY code
), classes AS (
    SELECT
        ['normal', 'suspicious status', 'bypass', 'brute force'][code + 1] AS class_name,
        if(predicted = 0, 0, correct / predicted) AS "precision",
        if(support = 0, 0, correct / support) AS recall,
        if(correct = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
        support
    FROM counts
)
SELECT *, (SELECT sum(correct) / sum(support) FROM counts) AS accuracy
FROM (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
    FROM classes
    UNION ALL
    SELECT
        'weighted avg',
        weighted_avg("precision", support),
        weighted_avg(recall, support),
        weighted_avg(f1, support),
        CAST(sum(support) AS BIGINT)
    FROM classes
)
WHERE support IS NOT NULL
