-- Open versions of the history.
SELECT employee_id, full_name, department, salary, valid_from FROM ({{scd2_full_refresh}}) WHERE is_current
