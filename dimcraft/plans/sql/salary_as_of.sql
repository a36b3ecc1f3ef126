-- One employee's salary at an instant.
SELECT employee_id, salary FROM ({{scd2_full_refresh}})
WHERE employee_id = 1000 AND valid_from <= TIMESTAMPTZ '2024-06-15 15:00:00+00'
  AND (valid_to > TIMESTAMPTZ '2024-06-15 15:00:00+00' OR valid_to IS NULL)
