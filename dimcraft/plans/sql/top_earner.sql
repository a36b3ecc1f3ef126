-- Highest salary, inactive rows included; lowest id wins a tie.
SELECT employee_id, full_name, department, salary FROM ({{scd1_full_refresh}})
WHERE salary IS NOT NULL ORDER BY salary DESC, employee_id LIMIT 1
