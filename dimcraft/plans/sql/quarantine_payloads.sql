-- Accepted or quarantined per landed document: the first envelope failure alone, else every broken field rule.
WITH land AS ({{land_raw_payloads}}),
cfg AS (SELECT * FROM envelope_configs WHERE enabled),
dynk AS (SELECT landing_id, payload_key FROM ({{unwrap_dynamic_key}}) WHERE payload_key IS NOT NULL),
canon AS ({{canonical_events}}),
ph AS ({{normalize_phones}}),
j AS (
    SELECT l.landing_id, l.source_team, l.is_json, c.source_team IS NOT NULL AS has_cfg,
           ce.landing_id IS NOT NULL AS has_payload, ce.employee_id, ce.event_type, ce.source_ts, ce.salary,
           ce.phone, ph.phone_status,
           CASE WHEN ce.landing_id IS NULL THEN false
                WHEN c.dynamic_parent IS NULL
                THEN coalesce(json_type(l.body, '$.' || c.payload_path || '.salary') <> 'NULL', false)
                ELSE coalesce(json_type(l.body, '$.' || c.dynamic_parent || '."' || dk.payload_key || '".salary') <> 'NULL', false)
           END AS salary_sent
    FROM land l LEFT JOIN cfg c USING (source_team) LEFT JOIN canon ce USING (landing_id)
    LEFT JOIN ph USING (landing_id) LEFT JOIN dynk dk USING (landing_id)
), r AS (
    SELECT landing_id, source_team,
           CASE WHEN NOT is_json THEN ['malformed_json']
                WHEN NOT has_cfg THEN ['unknown_envelope']
                WHEN NOT has_payload THEN ['no_payload']
                ELSE list_filter([
                    CASE WHEN NOT coalesce(employee_id > 0, false) THEN 'bad_key' END,
                    CASE WHEN NOT coalesce(event_type IN ('create', 'update', 'delete'), false) THEN 'bad_operation' END,
                    CASE WHEN source_ts IS NULL THEN 'bad_source_ts' END,
                    CASE WHEN salary_sent AND salary IS NULL THEN 'bad_salary' END,
                    CASE WHEN phone IS NOT NULL AND phone_status = 'invalid' THEN 'bad_phone' END],
                    lambda x: x IS NOT NULL) END AS reasons
    FROM j
)
SELECT landing_id, source_team, len(reasons) = 0 AS accepted, reasons FROM r
