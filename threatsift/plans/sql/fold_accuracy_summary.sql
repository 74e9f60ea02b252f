SELECT *, avg(accuracy) OVER () AS mean_accuracy, stddev_pop(accuracy) OVER () AS std_accuracy
FROM (
    SELECT
        CAST(fold AS INTEGER) AS fold,
        count(*) AS requests,
        count(*) FILTER (NOT differs) AS correct,
        correct / requests AS accuracy
    FROM (
        SELECT differs, ntile(4) OVER (PARTITION BY label ORDER BY ingest_seq) - 1 AS fold
        FROM served_count_skew
    )
    GROUP BY fold
)
