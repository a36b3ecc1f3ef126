-- Key ranges of four widths that hold a difference between the current dimension and the year-end snapshot, with both row counts.
WITH widths AS (SELECT unnest([1, 100, 10000, 1000000]) AS width),
issues AS ({{reconcile_snapshot}}),
sides AS (
    SELECT employee_id, 1 AS d, 0 AS s FROM ({{scd1_full_refresh}})
    UNION ALL
    SELECT employee_id, 0, 1 FROM source_snapshots WHERE snapshot_ts = TIMESTAMPTZ '2024-12-31 23:59:59+00'
)
SELECT width, CAST(floor(employee_id / width) AS BIGINT) AS range_no, sum(d) AS dimension_rows, sum(s) AS snapshot_rows
FROM sides, widths
GROUP BY ALL
HAVING bool_or(employee_id IN (SELECT employee_id FROM issues))
