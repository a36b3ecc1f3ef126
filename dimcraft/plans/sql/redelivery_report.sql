-- Repeated deliveries per source system and UTC arrival day; each change's earliest delivery is the original.
WITH ranked AS (
    SELECT source_system, CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
           row_number() OVER (PARTITION BY employee_id, _de_source_datetime, _de_source_operation,
                                           full_name, department, salary
                              ORDER BY _de_ingested_datetime, source_system) AS rn
    FROM employee_events
)
SELECT source_system, ingest_date, count(*) AS rows, count(*) FILTER (WHERE rn > 1) AS repeat_rows,
       count(*) FILTER (WHERE rn > 1) / count(*) AS repeat_share
FROM ranked GROUP BY ALL
