SELECT
    label,
    requests,
    requests / sum(requests) OVER () AS share,
    avg(requests) OVER () / requests AS weight
FROM (SELECT label, count(*) AS requests FROM label_requests_with_streaks GROUP BY label)
