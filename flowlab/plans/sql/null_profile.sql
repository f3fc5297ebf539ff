-- Nulls per record column over all training rows (NaN and empty text are not null).
SELECT count(*) FILTER (WHERE "duration" IS NULL) AS "duration",
       count(*) FILTER (WHERE "protocol_type" IS NULL) AS "protocol_type",
       count(*) FILTER (WHERE "service" IS NULL) AS "service",
       count(*) FILTER (WHERE "flag" IS NULL) AS "flag",
       count(*) FILTER (WHERE "src_bytes" IS NULL) AS "src_bytes",
       count(*) FILTER (WHERE "dst_bytes" IS NULL) AS "dst_bytes",
       count(*) FILTER (WHERE "land" IS NULL) AS "land",
       count(*) FILTER (WHERE "wrong_fragment" IS NULL) AS "wrong_fragment",
       count(*) FILTER (WHERE "urgent" IS NULL) AS "urgent",
       count(*) FILTER (WHERE "hot" IS NULL) AS "hot",
       count(*) FILTER (WHERE "num_failed_logins" IS NULL) AS "num_failed_logins",
       count(*) FILTER (WHERE "logged_in" IS NULL) AS "logged_in",
       count(*) FILTER (WHERE "num_compromised" IS NULL) AS "num_compromised",
       count(*) FILTER (WHERE "root_shell" IS NULL) AS "root_shell",
       count(*) FILTER (WHERE "su_attempted" IS NULL) AS "su_attempted",
       count(*) FILTER (WHERE "num_root" IS NULL) AS "num_root",
       count(*) FILTER (WHERE "num_file_creations" IS NULL) AS "num_file_creations",
       count(*) FILTER (WHERE "num_shells" IS NULL) AS "num_shells",
       count(*) FILTER (WHERE "num_access_files" IS NULL) AS "num_access_files",
       count(*) FILTER (WHERE "num_outbound_cmds" IS NULL) AS "num_outbound_cmds",
       count(*) FILTER (WHERE "is_host_login" IS NULL) AS "is_host_login",
       count(*) FILTER (WHERE "is_guest_login" IS NULL) AS "is_guest_login",
       count(*) FILTER (WHERE "count" IS NULL) AS "count",
       count(*) FILTER (WHERE "srv_count" IS NULL) AS "srv_count",
       count(*) FILTER (WHERE "serror_rate" IS NULL) AS "serror_rate",
       count(*) FILTER (WHERE "srv_serror_rate" IS NULL) AS "srv_serror_rate",
       count(*) FILTER (WHERE "rerror_rate" IS NULL) AS "rerror_rate",
       count(*) FILTER (WHERE "srv_rerror_rate" IS NULL) AS "srv_rerror_rate",
       count(*) FILTER (WHERE "same_srv_rate" IS NULL) AS "same_srv_rate",
       count(*) FILTER (WHERE "diff_srv_rate" IS NULL) AS "diff_srv_rate",
       count(*) FILTER (WHERE "srv_diff_host_rate" IS NULL) AS "srv_diff_host_rate",
       count(*) FILTER (WHERE "dst_host_count" IS NULL) AS "dst_host_count",
       count(*) FILTER (WHERE "dst_host_srv_count" IS NULL) AS "dst_host_srv_count",
       count(*) FILTER (WHERE "dst_host_same_srv_rate" IS NULL) AS "dst_host_same_srv_rate",
       count(*) FILTER (WHERE "dst_host_diff_srv_rate" IS NULL) AS "dst_host_diff_srv_rate",
       count(*) FILTER (WHERE "dst_host_same_src_port_rate" IS NULL) AS "dst_host_same_src_port_rate",
       count(*) FILTER (WHERE "dst_host_srv_diff_host_rate" IS NULL) AS "dst_host_srv_diff_host_rate",
       count(*) FILTER (WHERE "dst_host_serror_rate" IS NULL) AS "dst_host_serror_rate",
       count(*) FILTER (WHERE "dst_host_srv_serror_rate" IS NULL) AS "dst_host_srv_serror_rate",
       count(*) FILTER (WHERE "dst_host_rerror_rate" IS NULL) AS "dst_host_rerror_rate",
       count(*) FILTER (WHERE "dst_host_srv_rerror_rate" IS NULL) AS "dst_host_srv_rerror_rate",
       count(*) FILTER (WHERE "label" IS NULL) AS "label",
       count(*) FILTER (WHERE "score" IS NULL) AS "score"
FROM conn_records
