-- Employee and position versions valid at 00:00 UTC of each day of 2024, side by side.
WITH days AS (
    SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMPTZ) AS tick
    FROM range(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00', INTERVAL 1 DAY) t(d)
), e AS (
    SELECT h.employee_id, d.day, h.full_name, h.department, h.salary
    FROM days d JOIN ({{scd2_full_refresh}}) h
      ON h.valid_from <= d.tick AND (h.valid_to > d.tick OR h.valid_to IS NULL)
), p AS (
    SELECT h.employee_id, d.day, h.position_id, h.job_title, h.location, h.manager_id
    FROM days d JOIN ({{scd2_position_history}}) h
      ON h.valid_from <= d.tick AND (h.valid_to > d.tick OR h.valid_to IS NULL)
)
SELECT coalesce(e.employee_id, p.employee_id) AS employee_id, coalesce(e.day, p.day) AS day,
       e.full_name, e.department, e.salary, p.position_id, p.job_title, p.location, p.manager_id
FROM e FULL OUTER JOIN p ON e.employee_id = p.employee_id AND e.day = p.day
