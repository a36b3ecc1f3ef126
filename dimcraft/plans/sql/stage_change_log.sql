-- Staging holds every landed row once with its UTC ingest date.
SELECT *, CAST(_de_ingested_datetime AT TIME ZONE 'UTC' AS DATE) AS ingest_date FROM employee_events
