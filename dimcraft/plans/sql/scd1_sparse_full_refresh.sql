-- Current-state dimension from the sparse log.
WITH change_log AS (SELECT * FROM employee_events_sparse)
SELECT * FROM ({{scd1_sparse_core}})
