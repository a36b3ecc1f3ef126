-- Versions valid at the end of 2024 (half-open intervals), distinct, by key.
SELECT DISTINCT employee_id, full_name, department, salary FROM ({{scd2_full_refresh}})
WHERE valid_from <= TIMESTAMPTZ '2024-12-31 23:59:59+00'
  AND (valid_to > TIMESTAMPTZ '2024-12-31 23:59:59+00' OR valid_to IS NULL)
ORDER BY employee_id
