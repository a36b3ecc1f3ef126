-- Every version of one employee in time order.
SELECT employee_id, valid_from, valid_to, salary FROM ({{scd2_full_refresh}})
WHERE employee_id = 1000 ORDER BY valid_from, valid_to NULLS LAST
