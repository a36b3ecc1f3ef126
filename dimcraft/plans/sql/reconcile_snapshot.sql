-- Current dimension against the year-end snapshot, key by key.
WITH d AS ({{scd1_full_refresh}}),
s AS (SELECT employee_id, full_name, department, salary, status = 'ACTIVE' AS is_active
      FROM source_snapshots WHERE snapshot_ts = TIMESTAMPTZ '2024-12-31 23:59:59+00'),
j AS (
    SELECT coalesce(s.employee_id, d.employee_id) AS employee_id, s.employee_id IS NOT NULL AS in_s,
           d.employee_id IS NOT NULL AS in_d,
           list_filter([CASE WHEN s.full_name IS DISTINCT FROM d.full_name THEN 'full_name' END,
                        CASE WHEN s.department IS DISTINCT FROM d.department THEN 'department' END,
                        CASE WHEN s.salary IS DISTINCT FROM d.salary THEN 'salary' END,
                        CASE WHEN s.is_active IS DISTINCT FROM d.is_active THEN 'is_active' END], lambda x: x IS NOT NULL) AS diffs
    FROM s FULL OUTER JOIN d ON s.employee_id = d.employee_id
)
SELECT employee_id,
       CASE WHEN NOT in_d THEN 'missing' WHEN NOT in_s THEN 'extra' ELSE 'wrong' END AS issue,
       CASE WHEN in_d AND in_s THEN diffs ELSE CAST([] AS VARCHAR[]) END AS mismatched_columns
FROM j WHERE NOT in_d OR NOT in_s OR len(diffs) > 0
