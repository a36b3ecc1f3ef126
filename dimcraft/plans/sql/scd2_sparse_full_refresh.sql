-- Full history from the sparse log: the same rules, hydration fills the partial events.
WITH change_log AS (SELECT * FROM employee_events_sparse)
SELECT * FROM ({{scd2_core}})
