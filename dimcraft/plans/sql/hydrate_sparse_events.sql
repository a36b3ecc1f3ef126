-- Sparse events as full images: last non-NULL value so far per key.
SELECT employee_id,
       last_value(full_name IGNORE NULLS) OVER w AS full_name,
       last_value(department IGNORE NULLS) OVER w AS department,
       last_value(salary IGNORE NULLS) OVER w AS salary,
       _de_source_operation, _de_source_datetime, _de_ingested_datetime, source_system
FROM employee_events_sparse
WINDOW w AS (PARTITION BY employee_id
             ORDER BY _de_source_datetime, _de_ingested_datetime, _de_source_operation NULLS FIRST,
                      full_name NULLS FIRST, department NULLS FIRST, salary NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
