-- The twenty hosts with the most attack connections.
WITH k AS (SELECT dst_host, count(*) AS attacks FROM (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1) WHERE label IS NOT NULL AND label <> '' AND NOT starts_with(label, 'normal') GROUP BY dst_host)
SELECT CAST(row_number() OVER (ORDER BY attacks DESC, dst_host) AS INTEGER) AS rank, dst_host, attacks
FROM k ORDER BY attacks DESC, dst_host LIMIT 20
