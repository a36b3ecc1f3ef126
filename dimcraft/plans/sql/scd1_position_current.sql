-- Current position per employee: the latest position event wins.
SELECT employee_id, position_id, job_title, location, manager_id, fte,
       coalesce(_de_source_operation IN ('create', 'update'), false) AS is_active,
       _de_source_operation AS last_source_operation, _de_source_datetime AS last_source_datetime
FROM position_events
QUALIFY row_number() OVER (
    PARTITION BY employee_id
    ORDER BY _de_source_datetime DESC, _de_ingested_datetime DESC, _de_source_operation DESC NULLS LAST,
             position_id DESC NULLS LAST, job_title DESC NULLS LAST, location DESC NULLS LAST,
             manager_id DESC NULLS LAST, fte DESC NULLS LAST) = 1
