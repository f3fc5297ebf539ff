-- Precision and recall of the attack class per service over distinct labelled documents.
WITH d AS (SELECT DISTINCT "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "label", "num_failed_logins", "logged_in", "num_compromised", "count", "predictedLabel", "timestamp" FROM alert_docs WHERE label IN ('normal', 'attack')),
k AS (SELECT service, count(*) AS docs,
             count(*) FILTER (WHERE label = 'attack') AS attacks,
             count(*) FILTER (WHERE predictedLabel = 'attack') AS flagged,
             count(*) FILTER (WHERE label = 'attack' AND predictedLabel = 'attack') AS caught
      FROM d GROUP BY service)
SELECT service, docs, attacks, flagged, caught,
       CASE WHEN flagged > 0 THEN caught / flagged END AS precision,
       CASE WHEN attacks > 0 THEN caught / attacks END AS recall
FROM k
