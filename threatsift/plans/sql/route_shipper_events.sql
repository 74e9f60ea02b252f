SELECT event_id, topic, CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message' END AS value
FROM (SELECT *, CASE WHEN json_valid(envelope) THEN envelope END AS doc FROM shipper_events)
WHERE topic <> ''
