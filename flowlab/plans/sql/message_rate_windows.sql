-- Messages per partition in five-minute UTC windows of producer time.
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start, "partition", count(*) AS messages
FROM flow_messages GROUP BY ALL
