-- Ingest lag per source system and UTC arrival day; p95 is the value at rank ceil(0.95 n).
WITH l AS (
    SELECT source_system, CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
           (epoch_us(_de_ingested_datetime) - epoch_us(_de_source_datetime)) / 3600000000.0 AS lag
    FROM employee_events
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_system, ingest_date ORDER BY lag) AS rn,
           count(*) OVER (PARTITION BY source_system, ingest_date) AS n
    FROM l
)
SELECT source_system, ingest_date, count(*) AS rows, count(*) FILTER (WHERE lag > 24) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS negative_lag_rows, max(lag) AS max_lag_hours,
       max(lag) FILTER (WHERE rn = ceil(0.95 * n)) AS p95_lag_hours
FROM ranked GROUP BY ALL
