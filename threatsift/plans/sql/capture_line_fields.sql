-- The captured texts of each echo line as g, which is null unless the line is readable.
WITH typed AS (
    SELECT *, CASE
        WHEN contains(message, 'echo request') THEN 'request'
        WHEN contains(message, 'echo reply') THEN 'reply'
    END AS icmp_type
    FROM icmp_lines
), matched AS (
    SELECT *, CASE icmp_type
        WHEN 'request' THEN regexp_extract(
            message,
            '(?:(\d{4}-\d\d-\d\d) )?(\d\d:\d\d:\d\d(?:\.\d{1,6})?) IP (\S+) > (\S+): '
                || 'ICMP echo request, id (\d+), seq (\d+), length (\d+)',
            ['day', 'clock', 'src', 'dst', 'id', 'seq', 'length'])
        WHEN 'reply' THEN regexp_extract(
            message,
            '(?:(\d{4}-\d\d-\d\d) )?(\d\d:\d\d:\d\d(?:\.\d{1,6})?) IP (\S+) > (\S+): '
                || 'ICMP echo reply, id (\d+), seq (\d+), length (\d+)',
            ['day', 'clock', 'src', 'dst', 'id', 'seq', 'length'])
    END AS groups
    FROM typed
), ends AS (
    SELECT *, if(icmp_type = 'request', groups.src, groups.dst) AS remote FROM matched
)
SELECT ingest_seq, capture_date, icmp_type, CASE
    WHEN regexp_full_match(remote, '\d{1,3}(\.\d{1,3}){3}')
        AND list_max(TRY_CAST(string_split(remote, '.') AS INTEGER[])) <= 255
    THEN groups
END AS g
FROM ends
