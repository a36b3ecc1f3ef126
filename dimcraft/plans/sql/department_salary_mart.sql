-- Salary figures of active employees per normalized department.
SELECT upper(trim(department)) AS department, count(*) AS employees, count(salary) AS salaried,
       sum(salary) AS salary_total, min(salary) AS salary_min, max(salary) AS salary_max,
       CASE WHEN count(salary) > 0 THEN sum(salary) / count(salary) END AS salary_avg
FROM ({{scd1_full_refresh}}) WHERE is_active GROUP BY 1
