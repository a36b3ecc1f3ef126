-- Payroll lines joined to the version valid at payroll time.
SELECT f.payroll_id, f.employee_id, f.payroll_ts, f.gross_cents, f.currency, h.scd2_key, h.department, h.salary
FROM payroll_facts f
JOIN ({{scd2_full_refresh}}) h
  ON f.employee_id = h.employee_id AND h.valid_from <= f.payroll_ts
 AND (h.valid_to IS NULL OR f.payroll_ts < h.valid_to)
