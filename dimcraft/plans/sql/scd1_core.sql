-- Current-state dimension of the change log `change_log`: each key's latest event wins.
SELECT employee_id, full_name, department, salary,
       coalesce(_de_source_operation IN ('create', 'update'), false) AS is_active,
       _de_source_operation AS last_source_operation,
       _de_source_datetime AS last_source_datetime,
       CAST(NULL AS TIMESTAMPTZ) AS inserted_datetime, CAST(NULL AS VARCHAR) AS inserted_by,
       CAST(NULL AS TIMESTAMPTZ) AS updated_datetime, CAST(NULL AS VARCHAR) AS updated_by
FROM change_log
QUALIFY row_number() OVER (
    PARTITION BY employee_id
    ORDER BY _de_source_datetime DESC, _de_ingested_datetime DESC, _de_source_operation DESC NULLS LAST,
             full_name DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST) = 1
