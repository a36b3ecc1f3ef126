-- Starts, returns, ends and attribute changes of the employee and the position history.
WITH h AS (
    SELECT employee_id, 'employee' AS history, valid_from, valid_to,
           [full_name, department, CAST(salary AS VARCHAR)] AS vals, ['full_name', 'department', 'salary'] AS names
    FROM ({{scd2_full_refresh}}) WHERE valid_to IS NULL OR valid_to > valid_from
    UNION ALL
    SELECT employee_id, 'position', valid_from, valid_to,
           [CAST(position_id AS VARCHAR), job_title, location, CAST(manager_id AS VARCHAR), printf('%.1f', fte)],
           ['position_id', 'job_title', 'location', 'manager_id', 'fte']
    FROM ({{scd2_position_history}}) WHERE valid_to IS NULL OR valid_to > valid_from
), n AS (
    SELECT *, lag(valid_to) OVER w AS prev_to, lag(vals) OVER w AS prev_vals, row_number() OVER w AS rn,
           lead(valid_from) OVER w AS next_from
    FROM h WINDOW w AS (PARTITION BY employee_id, history ORDER BY valid_from)
), c AS (
    SELECT employee_id, history, valid_from, unnest(names) AS attribute, unnest(prev_vals) AS old_value, unnest(vals) AS new_value
    FROM n WHERE prev_to = valid_from
)
SELECT employee_id, valid_from AS event_ts, history, CASE WHEN rn = 1 THEN 'started' ELSE 'returned' END AS event_type,
       CAST(NULL AS VARCHAR) AS attribute, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM n WHERE prev_to IS DISTINCT FROM valid_from
UNION ALL
SELECT employee_id, valid_to, history, 'ended', NULL, NULL, NULL
FROM n WHERE valid_to IS NOT NULL AND next_from IS DISTINCT FROM valid_to
UNION ALL
SELECT employee_id, valid_from, history, 'changed', attribute, old_value, new_value
FROM c WHERE old_value IS DISTINCT FROM new_value
