-- Each distinct non-null value with the number of messages carrying it.
SELECT value, count(*) AS copies FROM flow_messages WHERE value IS NOT NULL GROUP BY value
