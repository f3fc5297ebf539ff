-- Training rows by first reason the cleaning rule drops them, or kept.
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN "duration" IS NULL OR "protocol_type" IS NULL OR "protocol_type" = '' OR "service" IS NULL OR "service" = '' OR "flag" IS NULL OR "flag" = '' OR "src_bytes" IS NULL OR "dst_bytes" IS NULL OR "land" IS NULL OR "wrong_fragment" IS NULL OR "urgent" IS NULL OR "hot" IS NULL OR "num_failed_logins" IS NULL OR "logged_in" IS NULL OR "num_compromised" IS NULL OR "root_shell" IS NULL OR "su_attempted" IS NULL OR "num_root" IS NULL OR "num_file_creations" IS NULL OR "num_shells" IS NULL OR "num_access_files" IS NULL OR "num_outbound_cmds" IS NULL OR "is_host_login" IS NULL OR "is_guest_login" IS NULL OR "count" IS NULL OR "srv_count" IS NULL OR "serror_rate" IS NULL OR "srv_serror_rate" IS NULL OR "rerror_rate" IS NULL OR "srv_rerror_rate" IS NULL OR "same_srv_rate" IS NULL OR "diff_srv_rate" IS NULL OR "srv_diff_host_rate" IS NULL OR "dst_host_count" IS NULL OR "dst_host_srv_count" IS NULL OR "dst_host_same_srv_rate" IS NULL OR "dst_host_diff_srv_rate" IS NULL OR "dst_host_same_src_port_rate" IS NULL OR "dst_host_srv_diff_host_rate" IS NULL OR "dst_host_serror_rate" IS NULL OR "dst_host_srv_serror_rate" IS NULL OR "dst_host_rerror_rate" IS NULL OR "dst_host_srv_rerror_rate" IS NULL THEN 'null_feature'
              WHEN isnan("duration") OR isnan("src_bytes") OR isnan("dst_bytes") OR isnan("land") OR isnan("wrong_fragment") OR isnan("urgent") OR isnan("hot") OR isnan("num_failed_logins") OR isnan("logged_in") OR isnan("num_compromised") OR isnan("root_shell") OR isnan("su_attempted") OR isnan("num_root") OR isnan("num_file_creations") OR isnan("num_shells") OR isnan("num_access_files") OR isnan("num_outbound_cmds") OR isnan("is_host_login") OR isnan("is_guest_login") OR isnan("count") OR isnan("srv_count") OR isnan("serror_rate") OR isnan("srv_serror_rate") OR isnan("rerror_rate") OR isnan("srv_rerror_rate") OR isnan("same_srv_rate") OR isnan("diff_srv_rate") OR isnan("srv_diff_host_rate") OR isnan("dst_host_count") OR isnan("dst_host_srv_count") OR isnan("dst_host_same_srv_rate") OR isnan("dst_host_diff_srv_rate") OR isnan("dst_host_same_src_port_rate") OR isnan("dst_host_srv_diff_host_rate") OR isnan("dst_host_serror_rate") OR isnan("dst_host_srv_serror_rate") OR isnan("dst_host_rerror_rate") OR isnan("dst_host_srv_rerror_rate") THEN 'nan_feature'
              WHEN label IS NULL OR label = '' THEN 'no_label'
              ELSE 'kept' END AS reason
  FROM conn_records) GROUP BY reason
