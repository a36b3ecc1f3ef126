-- One row per logical change with its latest delivery.
SELECT employee_id, full_name, department, salary, _de_source_operation, _de_source_datetime,
       max(_de_ingested_datetime) AS _de_ingested_datetime,
       arg_max(source_system, (_de_ingested_datetime, source_system, _de_batch_id)) AS source_system,
       arg_max(_de_batch_id, (_de_ingested_datetime, source_system, _de_batch_id)) AS _de_batch_id
FROM employee_events
GROUP BY employee_id, full_name, department, salary, _de_source_operation, _de_source_datetime
