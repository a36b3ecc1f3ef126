-- Keys changed in (2024-12-29, 2024-12-31] whose stored row (state at 2024-12-29) differs from the expected one.
WITH stored AS (
    SELECT * FROM (WITH change_log AS (SELECT * FROM employee_events
                                       WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-12-29 00:00:00+00')
                   SELECT * FROM ({{scd1_core}}))
), expected AS (
    SELECT * FROM (WITH change_log AS (SELECT * FROM employee_events
                                       WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-12-31 00:00:00+00')
                   SELECT * FROM ({{scd1_core}}))
), checked AS (
    SELECT DISTINCT employee_id FROM employee_events
    WHERE _de_ingested_datetime > TIMESTAMPTZ '2024-12-29 00:00:00+00'
      AND _de_ingested_datetime <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
)
SELECT e.employee_id, CASE WHEN s.employee_id IS NULL THEN 'missing' ELSE 'wrong' END AS issue,
       CASE WHEN s.employee_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE
       list_filter([CASE WHEN e.full_name IS DISTINCT FROM s.full_name THEN 'full_name' END,
                    CASE WHEN e.department IS DISTINCT FROM s.department THEN 'department' END,
                    CASE WHEN e.salary IS DISTINCT FROM s.salary THEN 'salary' END,
                    CASE WHEN e.is_active IS DISTINCT FROM s.is_active THEN 'is_active' END,
                    CASE WHEN e.last_source_operation IS DISTINCT FROM s.last_source_operation THEN 'last_source_operation' END,
                    CASE WHEN e.last_source_datetime IS DISTINCT FROM s.last_source_datetime THEN 'last_source_datetime' END],
                   lambda x: x IS NOT NULL) END AS mismatched_columns
FROM expected e JOIN checked c USING (employee_id) LEFT JOIN stored s USING (employee_id)
WHERE s.employee_id IS NULL OR e.full_name IS DISTINCT FROM s.full_name OR e.department IS DISTINCT FROM s.department
   OR e.salary IS DISTINCT FROM s.salary OR e.is_active IS DISTINCT FROM s.is_active
   OR e.last_source_operation IS DISTINCT FROM s.last_source_operation
   OR e.last_source_datetime IS DISTINCT FROM s.last_source_datetime
