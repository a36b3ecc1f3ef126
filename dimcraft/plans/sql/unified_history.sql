-- Segments between all version boundaries of employee and position history, each with both versions.
WITH e AS ({{scd2_full_refresh}}), p AS ({{scd2_position_history}}),
b AS (
    SELECT employee_id, valid_from AS t FROM e UNION SELECT employee_id, valid_to FROM e WHERE valid_to IS NOT NULL
    UNION SELECT employee_id, valid_from FROM p UNION SELECT employee_id, valid_to FROM p WHERE valid_to IS NOT NULL
), s AS (
    SELECT employee_id, t AS valid_from, lead(t) OVER (PARTITION BY employee_id ORDER BY t) AS valid_to FROM b
)
SELECT s.employee_id, s.valid_from, s.valid_to, e.full_name, e.department, e.salary,
       p.position_id, p.job_title, p.location, p.manager_id, p.fte,
       e.employee_id IS NOT NULL AS has_employee_version, p.employee_id IS NOT NULL AS has_position_version
FROM s
LEFT JOIN e ON e.employee_id = s.employee_id AND e.valid_from <= s.valid_from
           AND (e.valid_to IS NULL OR s.valid_from < e.valid_to)
LEFT JOIN p ON p.employee_id = s.employee_id AND p.valid_from <= s.valid_from
           AND (p.valid_to IS NULL OR s.valid_from < p.valid_to)
WHERE e.employee_id IS NOT NULL OR p.employee_id IS NOT NULL
