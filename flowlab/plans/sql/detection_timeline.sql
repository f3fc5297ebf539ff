-- Stored documents per UTC minute and predicted label.
SELECT date_trunc('minute', "timestamp") AS window_start, predictedLabel, count(*) AS flows
FROM alert_docs GROUP BY ALL
