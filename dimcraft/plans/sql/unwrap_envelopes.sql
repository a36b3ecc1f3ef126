-- Canonical events of teams with a fixed payload path; fields read by JSON type.
WITH c AS (
    SELECT source_team, payload_path, key_field, op_field, ts_field FROM envelope_configs
    WHERE enabled AND payload_path IS NOT NULL AND dynamic_parent IS NULL
), r AS (
    SELECT r.landing_id, r.source_team, r.received_at, c.key_field, c.op_field, c.ts_field,
           json_extract(r.body, '$.' || c.payload_path) AS payload,
           json_extract(r.body, CASE WHEN strpos(c.payload_path, '.') > 0
                                     THEN '$.' || regexp_replace(c.payload_path, '\.[^.]*$', '') ELSE '$' END) AS parent
    FROM raw_payloads r JOIN c USING (source_team)
    WHERE CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' ELSE false END
), located AS (SELECT * FROM r WHERE json_type(payload) = 'OBJECT')
SELECT * FROM ({{canonical_fields_core}})
