-- Per destination host: connections, labelled, attacks, attack share, distinct services.
WITH k AS (SELECT dst_host, count(*) AS flows,
                  count(*) FILTER (WHERE label IS NOT NULL AND label <> '') AS labelled,
                  count(*) FILTER (WHERE label IS NOT NULL AND label <> '' AND NOT starts_with(label, 'normal')) AS attacks,
                  count(DISTINCT service) AS services
           FROM (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1) GROUP BY dst_host)
SELECT dst_host, flows, labelled, attacks,
       CASE WHEN labelled > 0 THEN attacks / labelled END AS attack_share, services FROM k
