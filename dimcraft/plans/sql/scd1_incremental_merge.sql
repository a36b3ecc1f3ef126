-- After the run at 2024-12-31 00:00 UTC the dimension equals a full refresh of what had arrived.
WITH change_log AS (SELECT * FROM employee_events WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-12-31 00:00:00+00')
SELECT * FROM ({{scd1_core}})
