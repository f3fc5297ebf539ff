-- Frequency index (most frequent first, ties by value) of each categorical column.
WITH c AS (SELECT protocol_type, service, flag, CASE WHEN label IS NULL THEN NULL WHEN starts_with(label, 'normal') THEN label ELSE 'attack' END AS label FROM conn_records WHERE "duration" IS NOT NULL AND NOT isnan("duration") AND "protocol_type" IS NOT NULL AND "protocol_type" <> '' AND "service" IS NOT NULL AND "service" <> '' AND "flag" IS NOT NULL AND "flag" <> '' AND "src_bytes" IS NOT NULL AND NOT isnan("src_bytes") AND "dst_bytes" IS NOT NULL AND NOT isnan("dst_bytes") AND "land" IS NOT NULL AND NOT isnan("land") AND "wrong_fragment" IS NOT NULL AND NOT isnan("wrong_fragment") AND "urgent" IS NOT NULL AND NOT isnan("urgent") AND "hot" IS NOT NULL AND NOT isnan("hot") AND "num_failed_logins" IS NOT NULL AND NOT isnan("num_failed_logins") AND "logged_in" IS NOT NULL AND NOT isnan("logged_in") AND "num_compromised" IS NOT NULL AND NOT isnan("num_compromised") AND "root_shell" IS NOT NULL AND NOT isnan("root_shell") AND "su_attempted" IS NOT NULL AND NOT isnan("su_attempted") AND "num_root" IS NOT NULL AND NOT isnan("num_root") AND "num_file_creations" IS NOT NULL AND NOT isnan("num_file_creations") AND "num_shells" IS NOT NULL AND NOT isnan("num_shells") AND "num_access_files" IS NOT NULL AND NOT isnan("num_access_files") AND "num_outbound_cmds" IS NOT NULL AND NOT isnan("num_outbound_cmds") AND "is_host_login" IS NOT NULL AND NOT isnan("is_host_login") AND "is_guest_login" IS NOT NULL AND NOT isnan("is_guest_login") AND "count" IS NOT NULL AND NOT isnan("count") AND "srv_count" IS NOT NULL AND NOT isnan("srv_count") AND "serror_rate" IS NOT NULL AND NOT isnan("serror_rate") AND "srv_serror_rate" IS NOT NULL AND NOT isnan("srv_serror_rate") AND "rerror_rate" IS NOT NULL AND NOT isnan("rerror_rate") AND "srv_rerror_rate" IS NOT NULL AND NOT isnan("srv_rerror_rate") AND "same_srv_rate" IS NOT NULL AND NOT isnan("same_srv_rate") AND "diff_srv_rate" IS NOT NULL AND NOT isnan("diff_srv_rate") AND "srv_diff_host_rate" IS NOT NULL AND NOT isnan("srv_diff_host_rate") AND "dst_host_count" IS NOT NULL AND NOT isnan("dst_host_count") AND "dst_host_srv_count" IS NOT NULL AND NOT isnan("dst_host_srv_count") AND "dst_host_same_srv_rate" IS NOT NULL AND NOT isnan("dst_host_same_srv_rate") AND "dst_host_diff_srv_rate" IS NOT NULL AND NOT isnan("dst_host_diff_srv_rate") AND "dst_host_same_src_port_rate" IS NOT NULL AND NOT isnan("dst_host_same_src_port_rate") AND "dst_host_srv_diff_host_rate" IS NOT NULL AND NOT isnan("dst_host_srv_diff_host_rate") AND "dst_host_serror_rate" IS NOT NULL AND NOT isnan("dst_host_serror_rate") AND "dst_host_srv_serror_rate" IS NOT NULL AND NOT isnan("dst_host_srv_serror_rate") AND "dst_host_rerror_rate" IS NOT NULL AND NOT isnan("dst_host_rerror_rate") AND "dst_host_srv_rerror_rate" IS NOT NULL AND NOT isnan("dst_host_srv_rerror_rate") AND label IS NOT NULL AND label <> ''),
l AS (UNPIVOT c ON protocol_type, service, flag, label INTO NAME column_name VALUE value),
k AS (SELECT column_name, value, count(*) AS rows FROM l GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS "index"
FROM k
