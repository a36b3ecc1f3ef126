-- Case-insensitive, delimited record hash including the key.
SELECT employee_id, _de_source_datetime, _de_ingested_datetime, _de_source_operation,
       md5(coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(upper(full_name), '') || '|' ||
           coalesce(upper(department), '') || '|' || coalesce(CAST(salary AS VARCHAR), '')) AS record_hash
FROM employee_events
