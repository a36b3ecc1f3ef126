-- Sparse current state of `change_log`: each attribute from the latest event that carries it.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id
                                 ORDER BY _de_source_datetime DESC, _de_ingested_datetime DESC,
                                          _de_source_operation DESC NULLS LAST) AS rn
    FROM change_log
), attrs AS (
    SELECT employee_id,
           arg_max(full_name, (_de_source_datetime, _de_ingested_datetime, full_name)) FILTER (WHERE full_name IS NOT NULL) AS full_name,
           arg_max(department, (_de_source_datetime, _de_ingested_datetime, department)) FILTER (WHERE department IS NOT NULL) AS department,
           arg_max(salary, (_de_source_datetime, _de_ingested_datetime, salary)) FILTER (WHERE salary IS NOT NULL) AS salary
    FROM change_log GROUP BY employee_id
)
SELECT r.employee_id, a.full_name, a.department, a.salary,
       coalesce(r._de_source_operation IN ('create', 'update'), false) AS is_active,
       r._de_source_operation AS last_source_operation, r._de_source_datetime AS last_source_datetime,
       CAST(NULL AS TIMESTAMPTZ) AS inserted_datetime, CAST(NULL AS VARCHAR) AS inserted_by,
       CAST(NULL AS TIMESTAMPTZ) AS updated_datetime, CAST(NULL AS VARCHAR) AS updated_by
FROM ranked r JOIN attrs a USING (employee_id)
WHERE r.rn = 1
