-- After the run at 2024-12-31 00:00 UTC the sparse history equals a full sparse build of what had arrived.
WITH change_log AS (SELECT * FROM employee_events_sparse
                    WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-12-31 00:00:00+00')
SELECT * FROM ({{scd2_core}})
