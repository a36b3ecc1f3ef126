-- History from successive snapshots: runs of consecutive snapshots with the same active state.
WITH times AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS tn FROM (SELECT DISTINCT snapshot_ts FROM source_snapshots)),
s AS (
    SELECT x.employee_id, x.full_name, x.department, x.salary, x.snapshot_ts, t.tn, coalesce(x.status = 'ACTIVE', false) AS active
    FROM source_snapshots x JOIN times t USING (snapshot_ts)
), flagged AS (
    SELECT *, NOT coalesce(lag(tn) OVER w = tn - 1 AND lag(active) OVER w
                           AND lag(full_name) OVER w IS NOT DISTINCT FROM full_name
                           AND lag(department) OVER w IS NOT DISTINCT FROM department
                           AND lag(salary) OVER w IS NOT DISTINCT FROM salary, false) AS opens
    FROM s WINDOW w AS (PARTITION BY employee_id ORDER BY tn)
), runs AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY employee_id ORDER BY tn
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged WHERE active
), v AS (
    SELECT employee_id, run, arg_min(full_name, tn) AS full_name, arg_min(department, tn) AS department,
           arg_min(salary, tn) AS salary, min(snapshot_ts) AS valid_from, max(tn) AS last_tn
    FROM runs GROUP BY employee_id, run
)
SELECT v.employee_id, v.full_name, v.department, v.salary, v.valid_from, t.snapshot_ts AS valid_to,
       t.snapshot_ts IS NULL AS is_current
FROM v LEFT JOIN times t ON t.tn = v.last_tn + 1
