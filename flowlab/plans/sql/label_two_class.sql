-- Distinct raw labels with their two-class label and row count.
SELECT label AS raw_label, CASE WHEN label IS NULL THEN NULL WHEN starts_with(label, 'normal') THEN label ELSE 'attack' END AS two_class, count(*) AS rows
FROM conn_records GROUP BY label
