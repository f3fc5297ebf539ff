-- Per topic partition: messages, offset range and gaps, null values, time range.
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM flow_messages GROUP BY topic, "partition"
