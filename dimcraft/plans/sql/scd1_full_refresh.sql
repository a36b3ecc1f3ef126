-- Current-state dimension from the whole full-image log.
WITH change_log AS (SELECT * FROM employee_events)
SELECT * FROM ({{scd1_core}})
