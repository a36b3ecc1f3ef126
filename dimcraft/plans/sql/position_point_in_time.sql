-- Payroll lines joined to the position version valid at payroll time.
SELECT f.payroll_id, f.employee_id, f.payroll_ts, h.position_id, h.job_title, h.location, h.manager_id
FROM payroll_facts f
JOIN ({{scd2_position_history}}) h
  ON f.employee_id = h.employee_id AND h.valid_from <= f.payroll_ts
 AND (h.valid_to IS NULL OR f.payroll_ts < h.valid_to)
