-- Data tests of the dimensions, one row per test.
WITH d AS ({{scd1_full_refresh}}), h AS ({{scd2_full_refresh}}),
t AS (
    SELECT 'dim_unique_key' AS test_name, (SELECT count(*) FROM (SELECT employee_id FROM d GROUP BY 1 HAVING count(*) > 1)) AS failing_rows
    UNION ALL SELECT 'dim_not_null_key', (SELECT count(*) FROM d WHERE employee_id IS NULL)
    UNION ALL SELECT 'dim_accepted_operation', (SELECT count(*) FROM d WHERE NOT coalesce(last_source_operation IN ('create', 'update', 'delete'), false))
    UNION ALL SELECT 'history_one_current', (SELECT count(*) FROM (SELECT employee_id FROM h WHERE is_current GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'payroll_employee_exists', (SELECT count(*) FROM payroll_facts f WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.employee_id = f.employee_id))
    UNION ALL SELECT 'position_employee_exists', (SELECT count(*) FROM position_events p WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.employee_id = p.employee_id))
    UNION ALL SELECT 'position_manager_exists', (SELECT count(*) FROM position_events p WHERE p.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.employee_id = p.manager_id))
)
SELECT test_name, failing_rows, failing_rows = 0 AS passed FROM t
