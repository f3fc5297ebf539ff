-- Ten-minute windows with at least 20 connections to one destination host.
WITH u AS (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1),
k AS (SELECT dst_host, to_timestamp(floor(epoch(capture_ts) / 600) * 600) AS window_start,
             count(*) AS flows, count(DISTINCT service) AS services,
             count(*) FILTER (WHERE label IS NOT NULL AND label <> '') AS labelled,
             count(*) FILTER (WHERE label IS NOT NULL AND label <> '' AND NOT starts_with(label, 'normal')) AS attacks
      FROM u GROUP BY ALL)
SELECT dst_host, window_start, flows, services, attacks,
       CASE WHEN labelled > 0 THEN attacks / labelled END AS attack_share
FROM k WHERE flows >= 20
