-- Exact distinct employees of the last 7 and 28 days and to date, per day and source system, and for all systems together.
WITH e AS (
    SELECT DISTINCT employee_id, source_system, CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE) AS d FROM employee_events
), both_levels AS (SELECT * FROM e UNION SELECT employee_id, NULL, d FROM e),
days AS (SELECT CAST(t AS DATE) AS day FROM range((SELECT min(d) FROM e)::TIMESTAMP, (SELECT max(d) FROM e)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) r(t)),
spine AS (SELECT day, source_system FROM days, (SELECT DISTINCT source_system FROM both_levels))
SELECT s.day, s.source_system, CAST(count(DISTINCT employee_id) FILTER (WHERE d > s.day - 7) AS DOUBLE) AS last_7_days,
       CAST(count(DISTINCT employee_id) FILTER (WHERE d > s.day - 28) AS DOUBLE) AS last_28_days,
       CAST(count(DISTINCT employee_id) AS DOUBLE) AS to_date
FROM spine s LEFT JOIN both_levels b ON b.source_system IS NOT DISTINCT FROM s.source_system AND b.d <= s.day
GROUP BY ALL
