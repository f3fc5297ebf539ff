-- flow_ids delivered two or more times, with their copy count and label.
SELECT flow_id, count(*) AS copies, min(label) AS label
FROM conn_records GROUP BY flow_id HAVING count(*) >= 2
