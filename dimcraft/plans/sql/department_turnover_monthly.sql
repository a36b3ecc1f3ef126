-- Headcount moves per department and month of 2024, each figure counted from the versions themselves.
WITH v AS (
    SELECT employee_id, upper(trim(department)) AS department, valid_from, valid_to FROM ({{scd2_full_refresh}})
    WHERE valid_to IS NULL OR valid_to > valid_from
), n AS (
    SELECT *, lag(valid_to) OVER w IS NOT DISTINCT FROM valid_from AS follows, lag(department) OVER w AS came_from,
           valid_to IS NOT NULL AND lead(valid_from) OVER w IS NOT DISTINCT FROM valid_to AS followed,
           lead(department) OVER w AS went_to
    FROM v WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from)
), m AS (
    SELECT CAST(t AS DATE) AS month, t AS lo, t + INTERVAL 1 MONTH AS hi
    FROM range(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00', INTERVAL 1 MONTH) r(t)
)
SELECT * FROM (
    SELECT month, department,
           count(*) FILTER (WHERE valid_from < lo AND (valid_to >= lo OR valid_to IS NULL)) AS opening,
           count(*) FILTER (WHERE valid_from >= lo AND valid_from < hi AND NOT follows) AS joiners,
           count(*) FILTER (WHERE valid_from >= lo AND valid_from < hi AND follows AND came_from IS DISTINCT FROM department) AS moved_in,
           count(*) FILTER (WHERE valid_to >= lo AND valid_to < hi AND NOT followed) AS leavers,
           count(*) FILTER (WHERE valid_to >= lo AND valid_to < hi AND followed AND went_to IS DISTINCT FROM department) AS moved_out,
           count(*) FILTER (WHERE valid_from < hi AND (valid_to >= hi OR valid_to IS NULL)) AS closing
    FROM m CROSS JOIN n GROUP BY ALL)
WHERE opening + joiners + moved_in + leavers + moved_out + closing > 0
