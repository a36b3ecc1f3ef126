-- Payroll lines with no valid version, and why.
WITH h AS ({{scd2_full_refresh}}),
firsts AS (SELECT employee_id, min(valid_from) AS first_from FROM h GROUP BY employee_id)
SELECT f.payroll_id, f.employee_id, f.payroll_ts,
       CASE WHEN fi.first_from IS NULL THEN 'unknown_employee'
            WHEN f.payroll_ts < fi.first_from THEN 'before_first_version'
            ELSE 'in_gap' END AS reason
FROM payroll_facts f LEFT JOIN firsts fi USING (employee_id)
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.employee_id = f.employee_id AND h.valid_from <= f.payroll_ts
                  AND (h.valid_to IS NULL OR f.payroll_ts < h.valid_to))
