-- Connections and finite byte totals per UTC hour and two-class label (null when unlabelled).
SELECT date_trunc('hour', capture_ts) AS hour,
       CASE WHEN label IS NULL OR label = '' THEN NULL WHEN starts_with(label, 'normal') THEN label ELSE 'attack' END AS label,
       count(*) AS flows,
       coalesce(sum(src_bytes) FILTER (WHERE isfinite(src_bytes)), 0) AS src_bytes,
       coalesce(sum(dst_bytes) FILTER (WHERE isfinite(dst_bytes)), 0) AS dst_bytes
FROM (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1) GROUP BY ALL
