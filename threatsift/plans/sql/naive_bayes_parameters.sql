WITH priors AS (
    SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM label_requests_with_streaks
    GROUP BY label
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT feature) FROM request_tfidf_features)) AS feature
    FROM priors
), sums AS (
    SELECT label, feature, sum(weight) AS total
    FROM request_tfidf_features
    JOIN label_requests_with_streaks USING (ingest_seq)
    GROUP BY ALL
)
SELECT
    label,
    feature,
    coalesce(total, 0) AS weight_sum,
    ln((weight_sum + 1) / sum(weight_sum + 1) OVER (PARTITION BY label)) AS log_likelihood,
    log_prior
FROM cells
LEFT JOIN sums USING (label, feature)
