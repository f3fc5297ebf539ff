-- Distinct raw labels with their five-class label (attack family, else normal) and row count.
SELECT c.label AS raw_label, coalesce(a.family, 'normal') AS five_class, count(*) AS rows
FROM conn_records c LEFT JOIN attack_types a ON c.label = a.attack
GROUP BY c.label, a.family
