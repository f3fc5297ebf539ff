-- One document per distinct content, under its smallest id.
SELECT min(doc_id) AS doc_id, "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "label", "num_failed_logins", "logged_in", "num_compromised", "count", "predictedLabel", "timestamp" FROM alert_docs GROUP BY ALL
