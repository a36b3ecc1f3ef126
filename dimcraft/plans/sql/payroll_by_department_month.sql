-- Matched payroll per UTC month, department and currency.
SELECT CAST(date_trunc('month', payroll_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       upper(trim(department)) AS department, upper(trim(currency)) AS currency,
       count(*) AS lines, coalesce(sum(gross_cents), 0) AS gross_cents_total, count(DISTINCT employee_id) AS employees
FROM ({{payroll_point_in_time}}) GROUP BY ALL
