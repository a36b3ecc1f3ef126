-- Latest event per employee and exact operation value.
SELECT employee_id, _de_source_operation, full_name, department, salary, _de_source_datetime, _de_ingested_datetime
FROM employee_events
QUALIFY row_number() OVER (PARTITION BY employee_id, _de_source_operation
                           ORDER BY _de_source_datetime DESC, _de_ingested_datetime DESC,
                                    full_name DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST) = 1
