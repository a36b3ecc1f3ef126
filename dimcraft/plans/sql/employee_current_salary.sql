-- One employee's salary in the current-state dimension.
SELECT employee_id, salary FROM ({{scd1_full_refresh}}) WHERE employee_id = 1000
