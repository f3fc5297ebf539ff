-- Raw labels that are neither 'normal' nor an attack name, with a normalised spelling.
WITH k AS (SELECT label AS raw_label, count(*) AS rows FROM conn_records GROUP BY label),
known AS (SELECT attack AS name FROM attack_types UNION SELECT 'normal')
SELECT raw_label, rows, rtrim(trim(lower(raw_label)), '.') AS normalised,
       coalesce(rtrim(trim(lower(raw_label)), '.') IN (SELECT name FROM known), false) AS known
FROM k WHERE raw_label IS NULL OR raw_label NOT IN (SELECT name FROM known)
