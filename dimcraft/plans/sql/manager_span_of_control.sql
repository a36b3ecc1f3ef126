-- Direct reports per manager at 23:59:59 UTC of each month end of 2024, with the manager's current activity.
WITH ticks AS (
    SELECT CAST(d AS DATE) AS month_end, CAST(d AS TIMESTAMPTZ) + INTERVAL 86399 SECOND AS tick
    FROM range(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00', INTERVAL 1 DAY) t(d)
    WHERE CAST(d AS DATE) = last_day(CAST(d AS DATE))
), p AS (SELECT * FROM ({{scd2_position_history}}) WHERE manager_id IS NOT NULL),
counts AS (
    SELECT t.month_end, p.manager_id, count(*) AS direct_reports
    FROM ticks t JOIN p ON p.valid_from <= t.tick AND (p.valid_to > t.tick OR p.valid_to IS NULL)
    GROUP BY ALL
)
SELECT c.month_end, c.manager_id, c.direct_reports, coalesce(d.is_active, false) AS manager_active
FROM counts c LEFT JOIN ({{scd1_full_refresh}}) d ON d.employee_id = c.manager_id
