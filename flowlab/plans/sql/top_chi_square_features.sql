-- The ten ranking slots with the largest chi-squared statistic against the two-class label.
WITH c AS (SELECT flow_id, "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate", CASE WHEN label IS NULL THEN NULL WHEN starts_with(label, 'normal') THEN label ELSE 'attack' END AS label FROM conn_records WHERE "duration" IS NOT NULL AND NOT isnan("duration") AND "protocol_type" IS NOT NULL AND "protocol_type" <> '' AND "service" IS NOT NULL AND "service" <> '' AND "flag" IS NOT NULL AND "flag" <> '' AND "src_bytes" IS NOT NULL AND NOT isnan("src_bytes") AND "dst_bytes" IS NOT NULL AND NOT isnan("dst_bytes") AND "land" IS NOT NULL AND NOT isnan("land") AND "wrong_fragment" IS NOT NULL AND NOT isnan("wrong_fragment") AND "urgent" IS NOT NULL AND NOT isnan("urgent") AND "hot" IS NOT NULL AND NOT isnan("hot") AND "num_failed_logins" IS NOT NULL AND NOT isnan("num_failed_logins") AND "logged_in" IS NOT NULL AND NOT isnan("logged_in") AND "num_compromised" IS NOT NULL AND NOT isnan("num_compromised") AND "root_shell" IS NOT NULL AND NOT isnan("root_shell") AND "su_attempted" IS NOT NULL AND NOT isnan("su_attempted") AND "num_root" IS NOT NULL AND NOT isnan("num_root") AND "num_file_creations" IS NOT NULL AND NOT isnan("num_file_creations") AND "num_shells" IS NOT NULL AND NOT isnan("num_shells") AND "num_access_files" IS NOT NULL AND NOT isnan("num_access_files") AND "num_outbound_cmds" IS NOT NULL AND NOT isnan("num_outbound_cmds") AND "is_host_login" IS NOT NULL AND NOT isnan("is_host_login") AND "is_guest_login" IS NOT NULL AND NOT isnan("is_guest_login") AND "count" IS NOT NULL AND NOT isnan("count") AND "srv_count" IS NOT NULL AND NOT isnan("srv_count") AND "serror_rate" IS NOT NULL AND NOT isnan("serror_rate") AND "srv_serror_rate" IS NOT NULL AND NOT isnan("srv_serror_rate") AND "rerror_rate" IS NOT NULL AND NOT isnan("rerror_rate") AND "srv_rerror_rate" IS NOT NULL AND NOT isnan("srv_rerror_rate") AND "same_srv_rate" IS NOT NULL AND NOT isnan("same_srv_rate") AND "diff_srv_rate" IS NOT NULL AND NOT isnan("diff_srv_rate") AND "srv_diff_host_rate" IS NOT NULL AND NOT isnan("srv_diff_host_rate") AND "dst_host_count" IS NOT NULL AND NOT isnan("dst_host_count") AND "dst_host_srv_count" IS NOT NULL AND NOT isnan("dst_host_srv_count") AND "dst_host_same_srv_rate" IS NOT NULL AND NOT isnan("dst_host_same_srv_rate") AND "dst_host_diff_srv_rate" IS NOT NULL AND NOT isnan("dst_host_diff_srv_rate") AND "dst_host_same_src_port_rate" IS NOT NULL AND NOT isnan("dst_host_same_src_port_rate") AND "dst_host_srv_diff_host_rate" IS NOT NULL AND NOT isnan("dst_host_srv_diff_host_rate") AND "dst_host_serror_rate" IS NOT NULL AND NOT isnan("dst_host_serror_rate") AND "dst_host_srv_serror_rate" IS NOT NULL AND NOT isnan("dst_host_srv_serror_rate") AND "dst_host_rerror_rate" IS NOT NULL AND NOT isnan("dst_host_rerror_rate") AND "dst_host_srv_rerror_rate" IS NOT NULL AND NOT isnan("dst_host_srv_rerror_rate") AND label IS NOT NULL AND label <> ''),
w AS (UNPIVOT (SELECT duration, src_bytes, dst_bytes FROM c) ON duration, src_bytes, dst_bytes INTO NAME column_name VALUE v),
k AS (SELECT column_name, v, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT column_name, v, cnt,
             sum(cnt) OVER (PARTITION BY column_name ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(cnt) OVER (PARTITION BY column_name) AS n
      FROM k),
f AS (SELECT *, cum - cnt AS prev,
             ((cum - cnt) * 10000) // n + 1 <= least((cum * 10000) // n, 9999) AS is_cut FROM r),
bk AS (SELECT column_name, v, CAST(sum(CASE WHEN is_cut THEN 1 ELSE 0 END) OVER (PARTITION BY column_name ORDER BY v
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS bucket FROM f),
cats AS (UNPIVOT (SELECT protocol_type, service, flag FROM c) ON protocol_type, service, flag INTO NAME column_name VALUE value),
ck AS (SELECT column_name, value, count(*) AS rows FROM cats GROUP BY ALL),
ix AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM ck),
vec AS (SELECT c.label,
         bkt_duration.bucket AS s0,
         idx_protocol_type.idx AS s1,
         idx_service.idx AS s2,
         idx_flag.idx AS s3,
         bkt_src_bytes.bucket AS s4,
         bkt_dst_bytes.bucket AS s5,
         CAST(c."land" AS DOUBLE) AS s6,
         CAST(c."wrong_fragment" AS DOUBLE) AS s7,
         CAST(c."urgent" AS DOUBLE) AS s8,
         CAST(c."hot" AS DOUBLE) AS s9,
         CAST(c."num_failed_logins" AS DOUBLE) AS s10,
         CAST(c."logged_in" AS DOUBLE) AS s11,
         CAST(c."num_compromised" AS DOUBLE) AS s12,
         CAST(c."root_shell" AS DOUBLE) AS s13,
         CAST(c."su_attempted" AS DOUBLE) AS s14,
         CAST(c."num_root" AS DOUBLE) AS s15,
         CAST(c."num_file_creations" AS DOUBLE) AS s16,
         CAST(c."num_shells" AS DOUBLE) AS s17,
         CAST(c."num_access_files" AS DOUBLE) AS s18,
         CAST(c."num_outbound_cmds" AS DOUBLE) AS s19,
         CAST(c."is_host_login" AS DOUBLE) AS s20,
         CAST(c."is_guest_login" AS DOUBLE) AS s21,
         CAST(c."count" AS DOUBLE) AS s22,
         CAST(c."srv_count" AS DOUBLE) AS s23,
         CAST(c."serror_rate" AS DOUBLE) AS s24,
         CAST(c."srv_serror_rate" AS DOUBLE) AS s25,
         CAST(c."rerror_rate" AS DOUBLE) AS s26,
         CAST(c."srv_rerror_rate" AS DOUBLE) AS s27,
         CAST(c."same_srv_rate" AS DOUBLE) AS s28,
         CAST(c."diff_srv_rate" AS DOUBLE) AS s29,
         CAST(c."srv_diff_host_rate" AS DOUBLE) AS s30,
         CAST(c."dst_host_count" AS DOUBLE) AS s31,
         CAST(c."dst_host_srv_count" AS DOUBLE) AS s32,
         CAST(c."dst_host_same_srv_rate" AS DOUBLE) AS s33,
         CAST(c."dst_host_diff_srv_rate" AS DOUBLE) AS s34,
         CAST(c."dst_host_same_src_port_rate" AS DOUBLE) AS s35,
         CAST(c."dst_host_srv_diff_host_rate" AS DOUBLE) AS s36,
         CAST(c."dst_host_serror_rate" AS DOUBLE) AS s37,
         CAST(c."dst_host_srv_serror_rate" AS DOUBLE) AS s38,
         CAST(c."dst_host_rerror_rate" AS DOUBLE) AS s39,
         CAST(c."dst_host_srv_rerror_rate" AS DOUBLE) AS s40
        FROM c JOIN bk bkt_duration ON bkt_duration.column_name = 'duration' AND bkt_duration.v = c."duration" JOIN bk bkt_src_bytes ON bkt_src_bytes.column_name = 'src_bytes' AND bkt_src_bytes.v = c."src_bytes" JOIN bk bkt_dst_bytes ON bkt_dst_bytes.column_name = 'dst_bytes' AND bkt_dst_bytes.v = c."dst_bytes" JOIN ix idx_protocol_type ON idx_protocol_type.column_name = 'protocol_type' AND idx_protocol_type.value = c."protocol_type" JOIN ix idx_service ON idx_service.column_name = 'service' AND idx_service.value = c."service" JOIN ix idx_flag ON idx_flag.column_name = 'flag' AND idx_flag.value = c."flag"),
cells AS (SELECT CAST(replace(slot, 's', '') AS INTEGER) AS feature_index, value, label, count(*) AS o
          FROM (UNPIVOT vec ON s0, s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21, s22, s23, s24, s25, s26, s27, s28, s29, s30, s31, s32, s33, s34, s35, s36, s37, s38, s39, s40 INTO NAME slot VALUE value) GROUP BY ALL),
t AS (SELECT *, sum(o) OVER (PARTITION BY feature_index, value) AS rt,
             sum(o) OVER (PARTITION BY feature_index, label) AS ct,
             sum(o) OVER (PARTITION BY feature_index) AS n FROM cells),
s AS (SELECT feature_index,
             sum((o - rt * ct / n) * (o - rt * ct / n) / (rt * ct / n)) + (max(n) - sum(rt * ct / n)) AS statistic,
             CAST((count(DISTINCT value) - 1) * (count(DISTINCT label) - 1) AS INTEGER) AS dof
      FROM t GROUP BY feature_index),
nm AS (SELECT * FROM (VALUES (0, 'duration'), (1, 'protocol_type'), (2, 'service'), (3, 'flag'), (4, 'src_bytes'), (5, 'dst_bytes'), (6, 'land'), (7, 'wrong_fragment'), (8, 'urgent'), (9, 'hot'), (10, 'num_failed_logins'), (11, 'logged_in'), (12, 'num_compromised'), (13, 'root_shell'), (14, 'su_attempted'), (15, 'num_root'), (16, 'num_file_creations'), (17, 'num_shells'), (18, 'num_access_files'), (19, 'num_outbound_cmds'), (20, 'is_host_login'), (21, 'is_guest_login'), (22, 'count'), (23, 'srv_count'), (24, 'serror_rate'), (25, 'srv_serror_rate'), (26, 'rerror_rate'), (27, 'srv_rerror_rate'), (28, 'same_srv_rate'), (29, 'diff_srv_rate'), (30, 'srv_diff_host_rate'), (31, 'dst_host_count'), (32, 'dst_host_srv_count'), (33, 'dst_host_same_srv_rate'), (34, 'dst_host_diff_srv_rate'), (35, 'dst_host_same_src_port_rate'), (36, 'dst_host_srv_diff_host_rate'), (37, 'dst_host_serror_rate'), (38, 'dst_host_srv_serror_rate'), (39, 'dst_host_rerror_rate'), (40, 'dst_host_srv_rerror_rate')) AS v(feature_index, feature))
SELECT s.feature_index, nm.feature, s.statistic, s.dof
FROM s JOIN nm USING (feature_index)
ORDER BY statistic DESC, feature_index DESC LIMIT 10
