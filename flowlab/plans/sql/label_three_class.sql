-- Distinct raw labels with their three-class label (dos, probe, else normal) and row count.
SELECT c.label AS raw_label,
       CASE WHEN a.family IN ('dos', 'probe') THEN a.family ELSE 'normal' END AS three_class,
       count(*) AS rows
FROM conn_records c LEFT JOIN attack_types a ON c.label = a.attack
GROUP BY c.label, a.family
