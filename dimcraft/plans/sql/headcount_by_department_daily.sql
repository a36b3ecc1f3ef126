-- Versions valid at 23:59:59 UTC of each day of 2024, per normalized department.
WITH days AS (
    SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMPTZ) + INTERVAL 86399 SECOND AS tick
    FROM range(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00', INTERVAL 1 DAY) t(d)
)
SELECT d.day, upper(trim(h.department)) AS department, count(*) AS headcount,
       coalesce(sum(h.salary), 0) AS salary_total
FROM days d JOIN ({{scd2_full_refresh}}) h
  ON h.valid_from <= d.tick AND (h.valid_to > d.tick OR h.valid_to IS NULL)
GROUP BY ALL
