-- State valid at 2024-06-30 12:00 UTC as known at 2024-07-01 00:00 UTC and as known now.
WITH then_h AS (
    SELECT * FROM (WITH change_log AS (SELECT * FROM employee_events
                                       WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
                   SELECT * FROM ({{scd2_core}}))
    WHERE valid_from <= TIMESTAMPTZ '2024-06-30 12:00:00+00'
      AND (valid_to > TIMESTAMPTZ '2024-06-30 12:00:00+00' OR valid_to IS NULL)
), now_h AS (
    SELECT * FROM ({{scd2_full_refresh}})
    WHERE valid_from <= TIMESTAMPTZ '2024-06-30 12:00:00+00'
      AND (valid_to > TIMESTAMPTZ '2024-06-30 12:00:00+00' OR valid_to IS NULL)
)
SELECT coalesce(t.employee_id, n.employee_id) AS employee_id, t.department AS then_department,
       t.salary AS then_salary, n.department AS now_department, n.salary AS now_salary,
       t.employee_id IS NULL OR n.employee_id IS NULL OR t.department IS DISTINCT FROM n.department
           OR t.salary IS DISTINCT FROM n.salary AS restated
FROM then_h t FULL OUTER JOIN now_h n ON t.employee_id = n.employee_id
