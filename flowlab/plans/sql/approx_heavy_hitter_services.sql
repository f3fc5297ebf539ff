-- Services carrying at least one percent of all connections, with their row counts.
WITH k AS (SELECT service, count(*) AS approx_rows FROM conn_records GROUP BY service)
SELECT service, approx_rows FROM k
WHERE service IS NOT NULL AND approx_rows >= 0.01 * (SELECT count(*) FROM conn_records)
