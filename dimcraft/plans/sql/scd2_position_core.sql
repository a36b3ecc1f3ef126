-- Position history of `change_log` with the employee-history versioning rules.
WITH dedup AS (
    SELECT employee_id, position_id, job_title, location, manager_id, fte, _de_source_operation AS op,
           _de_source_datetime AS src, max(_de_ingested_datetime) AS ing
    FROM change_log
    GROUP BY employee_id, position_id, job_title, location, manager_id, fte, _de_source_operation, _de_source_datetime
), hyd AS (
    SELECT employee_id, op, src, ing,
           last_value(position_id IGNORE NULLS) OVER w AS position_id,
           last_value(job_title IGNORE NULLS) OVER w AS job_title,
           last_value(location IGNORE NULLS) OVER w AS location,
           last_value(manager_id IGNORE NULLS) OVER w AS manager_id,
           last_value(fte IGNORE NULLS) OVER w AS fte
    FROM dedup
    WINDOW w AS (PARTITION BY employee_id
                 ORDER BY src, ing, op NULLS FIRST, position_id NULLS FIRST, job_title NULLS FIRST,
                          location NULLS FIRST, manager_id NULLS FIRST, fte NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), seq AS (
    SELECT *, CASE op WHEN 'delete' THEN 1 WHEN 'update' THEN 2 WHEN 'create' THEN 3 ELSE 4 END AS r FROM hyd
), marked AS (
    SELECT *, row_number() OVER s AS rn, lag(op) OVER s AS prev_op,
           lag(position_id) OVER s AS p1, lag(job_title) OVER s AS p2, lag(location) OVER s AS p3,
           lag(manager_id) OVER s AS p4, lag(fte) OVER s AS p5
    FROM seq
    WINDOW s AS (PARTITION BY employee_id
                 ORDER BY src, r, ing, op NULLS FIRST, position_id NULLS FIRST, job_title NULLS FIRST,
                          location NULLS FIRST, manager_id NULLS FIRST, fte NULLS FIRST)
), acted AS (
    SELECT *, CASE WHEN op = 'delete' THEN 'close'
                   WHEN rn = 1 OR prev_op = 'delete' OR position_id IS DISTINCT FROM p1
                        OR job_title IS DISTINCT FROM p2 OR location IS DISTINCT FROM p3
                        OR manager_id IS DISTINCT FROM p4 OR fte IS DISTINCT FROM p5 THEN 'open' END AS action
    FROM marked
), bounds AS (
    SELECT *, lead(src) OVER (PARTITION BY employee_id
                              ORDER BY src, r, ing, op NULLS FIRST, position_id NULLS FIRST, job_title NULLS FIRST,
                                       location NULLS FIRST, manager_id NULLS FIRST, fte NULLS FIRST) AS next_src
    FROM acted WHERE action IS NOT NULL
)
SELECT md5(CAST(employee_id AS VARCHAR) || '|' || CAST(epoch_us(src) AS VARCHAR)) AS scd2_key,
       employee_id, position_id, job_title, location, manager_id, fte, src AS valid_from, next_src AS valid_to,
       next_src IS NULL AS is_current, next_src IS NULL AS is_active
FROM bounds WHERE action = 'open'
