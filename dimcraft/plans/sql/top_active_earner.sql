-- Highest salary among active rows of the sparse-feed dimension.
SELECT employee_id, full_name, department, salary FROM ({{scd1_sparse_full_refresh}})
WHERE is_active AND salary IS NOT NULL ORDER BY salary DESC, employee_id LIMIT 1
