-- Connections per UTC day and attack family.
SELECT CAST(c.capture_ts AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN a.family IS NOT NULL THEN a.family WHEN c.label = 'normal' THEN 'normal' ELSE 'other' END AS family, count(*) AS flows
FROM (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1) c LEFT JOIN attack_types a ON c.label = a.attack GROUP BY ALL
