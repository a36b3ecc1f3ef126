-- Each batch against its control file.
WITH m AS (SELECT DISTINCT * FROM batch_manifests),
l AS (
    SELECT _de_batch_id AS batch_id, max(source_system) AS landed_source, count(*) AS landed_rows,
           coalesce(sum(salary), 0) AS landed_salary_total, count(DISTINCT employee_id) AS landed_employees
    FROM employee_events GROUP BY _de_batch_id
)
SELECT coalesce(m.batch_id, l.batch_id) AS batch_id, coalesce(m.source_system, l.landed_source) AS source_system,
       m.declared_rows, coalesce(l.landed_rows, 0) AS landed_rows,
       m.declared_salary_total, coalesce(l.landed_salary_total, 0) AS landed_salary_total,
       m.declared_employees, coalesce(l.landed_employees, 0) AS landed_employees,
       CASE WHEN m.batch_id IS NULL THEN 'missing_manifest'
            WHEN m.declared_rows <> coalesce(l.landed_rows, 0) THEN 'count_mismatch'
            WHEN m.declared_salary_total <> coalesce(l.landed_salary_total, 0) THEN 'salary_mismatch'
            WHEN m.declared_employees <> coalesce(l.landed_employees, 0) THEN 'employee_mismatch'
            ELSE 'ok' END AS status
FROM m FULL OUTER JOIN l ON m.batch_id = l.batch_id
