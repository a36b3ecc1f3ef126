-- Salary changes between consecutive versions of a key.
WITH v AS (
    SELECT employee_id, valid_from, valid_to, salary,
           lag(salary) OVER w AS old_salary, lag(valid_to) OVER w AS prev_to, row_number() OVER w AS rn
    FROM ({{scd2_full_refresh}})
    WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from, valid_to NULLS LAST)
)
SELECT employee_id, valid_from AS changed_at, old_salary, salary AS new_salary, salary - old_salary AS delta,
       coalesce(prev_to < valid_from, false) AS after_gap
FROM v WHERE rn > 1 AND salary IS DISTINCT FROM old_salary
