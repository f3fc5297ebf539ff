-- Every topic record unchanged, with its UTC producer date.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
FROM flow_messages
