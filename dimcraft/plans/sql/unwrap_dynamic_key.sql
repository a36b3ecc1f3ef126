-- Payloads under a key chosen by the source: members of the dynamic parent that are objects and not reserved.
WITH c AS (
    SELECT source_team, dynamic_parent, reserved_keys, key_field, op_field, ts_field FROM envelope_configs
    WHERE enabled AND dynamic_parent IS NOT NULL
), r AS (
    SELECT r.landing_id, r.source_team, r.received_at, c.reserved_keys, c.key_field, c.op_field, c.ts_field,
           json_extract(r.body, '$.' || c.dynamic_parent) AS dyn
    FROM raw_payloads r JOIN c USING (source_team)
    WHERE CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' ELSE false END
), o AS (
    SELECT *, list_filter(json_keys(dyn), lambda k: NOT list_contains(reserved_keys, k)
                          AND json_type(json_extract(dyn, '$."' || k || '"')) = 'OBJECT') AS cands
    FROM r WHERE json_type(dyn) = 'OBJECT'
), located AS (
    SELECT landing_id, source_team, received_at, key_field, op_field, ts_field, len(cands) AS candidate_count,
           CASE WHEN len(cands) = 1 THEN cands[1] END AS payload_key,
           CASE WHEN len(cands) = 1 THEN json_extract(dyn, '$."' || cands[1] || '"') END AS payload,
           CASE WHEN len(cands) = 1 THEN dyn END AS parent
    FROM o
)
SELECT l.landing_id, l.source_team, CAST(l.candidate_count AS INTEGER) AS candidate_count, l.payload_key,
       f.employee_id, f.full_name, f.department, f.salary, f.phone, f.street, f.city, f.state, f.postal_code,
       f.event_type, f.source_ts, CASE WHEN l.payload_key IS NOT NULL THEN f._de_ingested_datetime END AS _de_ingested_datetime
FROM located l LEFT JOIN ({{canonical_fields_core}}) f ON f.landing_id = l.landing_id AND l.payload_key IS NOT NULL
