-- Flows, predicted attacks and byte sums per protocol, service and flag.
SELECT 'protocol_type' AS dimension, protocol_type AS value, count(*) AS flows,
       count(*) FILTER (WHERE predictedLabel = 'attack') AS predicted_attacks,
       sum(src_bytes) AS src_bytes, sum(dst_bytes) AS dst_bytes
FROM alert_docs GROUP BY protocol_type
UNION ALL
SELECT 'service' AS dimension, service AS value, count(*) AS flows,
       count(*) FILTER (WHERE predictedLabel = 'attack') AS predicted_attacks,
       sum(src_bytes) AS src_bytes, sum(dst_bytes) AS dst_bytes
FROM alert_docs GROUP BY service
UNION ALL
SELECT 'flag' AS dimension, flag AS value, count(*) AS flows,
       count(*) FILTER (WHERE predictedLabel = 'attack') AS predicted_attacks,
       sum(src_bytes) AS src_bytes, sum(dst_bytes) AS dst_bytes
FROM alert_docs GROUP BY flag
