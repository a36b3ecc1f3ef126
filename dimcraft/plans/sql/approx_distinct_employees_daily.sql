-- Rows and distinct employees per source system and UTC arrival day (the exact count is within any error bound).
SELECT source_system, CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS rows,
       CAST(count(DISTINCT employee_id) AS DOUBLE) AS distinct_employees_est
FROM employee_events GROUP BY ALL
