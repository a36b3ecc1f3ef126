-- Daily changes per source system against the trailing 28 days, empty days as zero.
WITH bounds AS (
    SELECT min(CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE)) AS lo,
           max(CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE)) AS hi FROM employee_events
), spine AS (
    SELECT s.source_system, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT source_system FROM employee_events) s, bounds b,
         range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), counts AS (
    SELECT source_system, CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes
    FROM employee_events GROUP BY ALL
), full_days AS (
    SELECT sp.source_system, sp.day, coalesce(c.changes, 0) AS changes
    FROM spine sp LEFT JOIN counts c USING (source_system, day)
), stats AS (
    SELECT *, count(*) OVER w AS n, avg(changes) OVER w AS m, stddev_samp(changes) OVER w AS sd
    FROM full_days
    WINDOW w AS (PARTITION BY source_system ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT source_system, day, changes,
       CASE WHEN n >= 28 THEN m END AS baseline_mean, CASE WHEN n >= 28 THEN sd END AS baseline_stddev,
       CASE WHEN n >= 28 AND sd <> 0 THEN (changes - m) / sd END AS z,
       CASE WHEN n < 28 THEN false WHEN sd = 0 THEN changes <> m ELSE abs((changes - m) / sd) > 3 END AS is_anomaly
FROM stats
