-- Current dimension from accepted canonical events with sparse rules (a missing member means unchanged).
WITH q AS (SELECT landing_id FROM ({{quarantine_payloads}}) WHERE accepted),
ev AS (
    SELECT c.employee_id, c.full_name, c.department, c.salary, ph.phone_e164, c.event_type AS op,
           c.source_ts AS src, c._de_ingested_datetime AS ing
    FROM ({{canonical_events}}) c JOIN q USING (landing_id) LEFT JOIN ({{normalize_phones}}) ph USING (landing_id)
), latest AS (
    SELECT employee_id, op, src FROM ev
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY src DESC, ing DESC, op DESC NULLS LAST) = 1
), attrs AS (
    SELECT employee_id,
           arg_max(full_name, (src, ing, full_name)) FILTER (WHERE full_name IS NOT NULL) AS full_name,
           arg_max(department, (src, ing, department)) FILTER (WHERE department IS NOT NULL) AS department,
           arg_max(salary, (src, ing, salary)) FILTER (WHERE salary IS NOT NULL) AS salary,
           arg_max(phone_e164, (src, ing, phone_e164)) FILTER (WHERE phone_e164 IS NOT NULL) AS phone_e164
    FROM ev GROUP BY employee_id
)
SELECT l.employee_id, a.full_name, a.department, a.salary, a.phone_e164,
       coalesce(l.op IN ('create', 'update'), false) AS is_active, l.op AS last_source_operation,
       l.src AS last_source_datetime
FROM latest l JOIN attrs a USING (employee_id)
