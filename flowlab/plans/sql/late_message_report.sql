-- Messages more than 60 s behind the latest time at lower offsets of their partition.
WITH m AS (SELECT topic, "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM flow_messages)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(m) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM m WHERE m IS NOT NULL AND epoch_us(m) - epoch_us("timestamp") > 60000000
