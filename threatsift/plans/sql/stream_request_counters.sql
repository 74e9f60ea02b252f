SELECT
    ingest_seq,
    ip,
    url,
    prior,
    streak,
    ['normal', 'suspicious status', 'bypass', 'brute force'][label + 1] AS prediction
FROM served_count_skew
JOIN structure_access_log USING (ingest_seq)
