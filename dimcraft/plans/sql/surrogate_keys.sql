-- Entity key per (source system, employee id): a length-prefixed encoding of the pair.
SELECT source_system, employee_id,
       CASE WHEN source_system IS NULL THEN '-' ELSE length(source_system) || ':' || source_system END || '|' ||
       length(CAST(employee_id AS VARCHAR)) || ':' || CAST(employee_id AS VARCHAR) AS employee_sk,
       min(_de_ingested_datetime) AS first_seen_ingest
FROM employee_events GROUP BY source_system, employee_id
