-- Control totals of the current dimension against the year-end source snapshot.
WITH d AS ({{scd1_full_refresh}}),
s AS (SELECT * FROM source_snapshots WHERE snapshot_ts = TIMESTAMPTZ '2024-12-31 23:59:59+00'),
dv AS (
    SELECT 'row_count' AS measure, count(*) AS v FROM d
    UNION ALL SELECT 'distinct_employees', count(DISTINCT employee_id) FROM d
    UNION ALL SELECT 'active_count', count(*) FILTER (WHERE is_active) FROM d
    UNION ALL SELECT 'active_salary_total', coalesce(sum(salary) FILTER (WHERE is_active), 0) FROM d
),
sv AS (
    SELECT 'row_count' AS measure, count(*) AS v FROM s
    UNION ALL SELECT 'distinct_employees', count(DISTINCT employee_id) FROM s
    UNION ALL SELECT 'active_count', count(*) FILTER (WHERE status = 'ACTIVE') FROM s
    UNION ALL SELECT 'active_salary_total', coalesce(sum(salary) FILTER (WHERE status = 'ACTIVE'), 0) FROM s
)
SELECT dv.measure, dv.v AS dimension_value, sv.v AS source_value, dv.v - sv.v AS difference, dv.v = sv.v AS matches
FROM dv JOIN sv USING (measure)
