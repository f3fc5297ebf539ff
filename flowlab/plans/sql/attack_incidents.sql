-- Attack connections of a host with at most 30 minutes between neighbours, as one incident.
WITH a AS (SELECT dst_host, capture_ts, service, label,
                  capture_ts - lag(capture_ts) OVER (PARTITION BY dst_host ORDER BY capture_ts) > INTERVAL 30 MINUTE AS starts
           FROM (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1)
           WHERE label <> '' AND NOT starts_with(label, 'normal')),
     n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY dst_host ORDER BY capture_ts) AS incident FROM a)
SELECT dst_host, min(capture_ts) AS first_seen, max(capture_ts) AS last_seen, count(*) AS connections,
       count(DISTINCT service) AS services, list_sort(list(DISTINCT label)) AS attacks
FROM n GROUP BY dst_host, incident
