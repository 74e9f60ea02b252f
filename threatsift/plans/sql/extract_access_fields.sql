SELECT
    ingest_seq,
    unnest(regexp_extract(
        message,
        '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\S+) ([^"]+)" (\d{3}) (\d+) "([^"]*)" "([^"]+)"',
        ['ip', 'time_text', 'method', 'path', 'status', 'size', 'referrer', 'user_agent']
    ))
FROM access_lines
