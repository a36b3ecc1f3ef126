-- Canonical rows of both envelope kinds (dynamic ones only with a unique payload key).
SELECT landing_id, source_team, employee_id, full_name, department, salary, phone, street, city, state,
       postal_code, event_type, source_ts, _de_ingested_datetime FROM ({{unwrap_envelopes}})
UNION ALL
SELECT landing_id, source_team, employee_id, full_name, department, salary, phone, street, city, state,
       postal_code, event_type, source_ts, _de_ingested_datetime FROM ({{unwrap_dynamic_key}}) WHERE payload_key IS NOT NULL
