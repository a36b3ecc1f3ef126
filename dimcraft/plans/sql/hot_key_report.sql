-- The ten employees with most change events and their share of all rows.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, employee_id) AS INTEGER) AS rank, employee_id,
       count(*) AS events, count(*) / (SELECT count(*) FROM employee_events) AS share
FROM employee_events GROUP BY employee_id
ORDER BY events DESC, employee_id LIMIT 10
