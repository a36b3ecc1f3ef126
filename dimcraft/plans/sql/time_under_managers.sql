-- Time of 2024 under each manager: every position version joined with every version of its manager that overlaps it.
WITH p AS (
    SELECT employee_id, manager_id, greatest(valid_from, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS a,
           least(coalesce(valid_to, TIMESTAMPTZ '2025-01-01 00:00:00+00'), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS b
    FROM ({{scd2_position_history}}) WHERE manager_id IS NOT NULL
), m AS (SELECT employee_id AS manager_id, upper(trim(department)) AS dept, valid_from, valid_to FROM ({{scd2_full_refresh}})),
known AS (
    SELECT p.employee_id, p.manager_id, m.dept,
           sum(epoch_us(least(p.b, coalesce(m.valid_to, p.b))) - epoch_us(greatest(p.a, m.valid_from))) AS us
    FROM p JOIN m ON m.manager_id = p.manager_id AND m.valid_from < p.b AND (m.valid_to IS NULL OR m.valid_to > p.a)
                     AND (m.valid_to IS NULL OR m.valid_to > m.valid_from)
    WHERE p.a < p.b GROUP BY ALL
), total AS (SELECT employee_id, manager_id, sum(epoch_us(b) - epoch_us(a)) AS us FROM p WHERE a < b GROUP BY ALL)
SELECT employee_id, manager_id, true AS manager_employed, dept AS manager_department, us / 86400000000.0 AS days FROM known WHERE us > 0
UNION ALL
SELECT t.employee_id, t.manager_id, false, NULL, (t.us - coalesce(k.us, 0)) / 86400000000.0
FROM total t LEFT JOIN (SELECT employee_id, manager_id, sum(us) AS us FROM known GROUP BY ALL) k USING (employee_id, manager_id)
WHERE t.us > coalesce(k.us, 0)
