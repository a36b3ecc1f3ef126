-- Current-state dimension from the batches that both control checks pass.
WITH change_log AS (
    SELECT * FROM employee_events
    WHERE _de_batch_id IN (SELECT batch_id FROM ({{verify_control_files}}) WHERE status = 'ok')
      AND _de_batch_id IN (SELECT batch_id FROM ({{verify_batch_checksums}}) WHERE status = 'ok')
)
SELECT * FROM ({{scd1_core}})
