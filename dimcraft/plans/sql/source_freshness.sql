-- Staleness per source system as of 2024-12-31 00:00 UTC, limit 60 minutes.
WITH agg AS (
    SELECT source_system,
           max(_de_ingested_datetime) FILTER (WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-12-31 00:00:00+00') AS last_ingested,
           count(*) FILTER (WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
                              AND _de_ingested_datetime > TIMESTAMPTZ '2024-12-30 00:00:00+00') AS rows_last_24h
    FROM employee_events GROUP BY source_system
)
SELECT source_system, last_ingested,
       (epoch_us(TIMESTAMPTZ '2024-12-31 00:00:00+00') - epoch_us(last_ingested)) / 60000000.0 AS lag_minutes,
       rows_last_24h,
       coalesce((epoch_us(TIMESTAMPTZ '2024-12-31 00:00:00+00') - epoch_us(last_ingested)) / 60000000.0 > 60, true)
           OR rows_last_24h = 0 AS is_stale
FROM agg
