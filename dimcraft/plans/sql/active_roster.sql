-- Active employees of the current-state dimension.
SELECT employee_id, full_name, department, salary FROM ({{scd1_full_refresh}}) WHERE is_active ORDER BY employee_id
