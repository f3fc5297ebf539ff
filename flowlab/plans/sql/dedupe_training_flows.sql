-- One row per flow_id (copies are equal in every column).
SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY flow_id) = 1
