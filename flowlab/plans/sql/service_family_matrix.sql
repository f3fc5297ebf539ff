-- Connections per service and attack family, with the family's share of the service.
WITH k AS (SELECT c.service, CASE WHEN a.family IS NOT NULL THEN a.family WHEN c.label = 'normal' THEN 'normal' ELSE 'other' END AS family, count(*) AS flows
           FROM (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1) c LEFT JOIN attack_types a ON c.label = a.attack GROUP BY ALL)
SELECT service, family, flows, flows / sum(flows) OVER (PARTITION BY service) AS share FROM k
