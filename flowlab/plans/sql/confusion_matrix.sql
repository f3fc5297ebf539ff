-- Distinct documents per (true label, predicted label).
SELECT label, predictedLabel, count(*) AS docs
FROM (SELECT DISTINCT "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "label", "num_failed_logins", "logged_in", "num_compromised", "count", "predictedLabel", "timestamp" FROM alert_docs) GROUP BY label, predictedLabel
