-- Position history with the employee-history versioning rules.
WITH change_log AS (SELECT * FROM position_events)
SELECT * FROM ({{scd2_position_core}})
