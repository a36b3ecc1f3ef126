-- Deduplicated, hydrated events with their position and action in the history build.
WITH change_log AS (SELECT * FROM employee_events),
dedup AS (
    SELECT employee_id, full_name, department, salary, _de_source_operation AS op,
           _de_source_datetime AS src, max(_de_ingested_datetime) AS ing
    FROM change_log
    GROUP BY employee_id, full_name, department, salary, _de_source_operation, _de_source_datetime
), hyd AS (
    SELECT employee_id, op, src, ing,
           last_value(full_name IGNORE NULLS) OVER w AS full_name,
           last_value(department IGNORE NULLS) OVER w AS department,
           last_value(salary IGNORE NULLS) OVER w AS salary
    FROM dedup
    WINDOW w AS (PARTITION BY employee_id
                 ORDER BY src, ing, op NULLS FIRST, full_name NULLS FIRST, department NULLS FIRST, salary NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), seq AS (
    SELECT *, CASE op WHEN 'delete' THEN 1 WHEN 'update' THEN 2 WHEN 'create' THEN 3 ELSE 4 END AS r FROM hyd
), marked AS (
    SELECT *, row_number() OVER s AS rn, lag(op) OVER s AS prev_op,
           lag(full_name) OVER s AS prev_name, lag(department) OVER s AS prev_dept, lag(salary) OVER s AS prev_salary
    FROM seq
    WINDOW s AS (PARTITION BY employee_id
                 ORDER BY src, r, ing, op NULLS FIRST, full_name NULLS FIRST, department NULLS FIRST, salary NULLS FIRST)
)
SELECT employee_id, CAST(rn AS INTEGER) AS event_seq, src AS _de_source_datetime, op AS _de_source_operation,
       ing AS _de_ingested_datetime,
       CASE WHEN op = 'delete' THEN 'close'
            WHEN rn = 1 OR prev_op = 'delete' OR full_name IS DISTINCT FROM prev_name
                 OR department IS DISTINCT FROM prev_dept OR salary IS DISTINCT FROM prev_salary THEN 'open'
       END AS action
FROM marked
