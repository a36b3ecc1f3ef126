-- Addresses: collapsed upper-case street with the last word abbreviated, state code from code, name or alias.
WITH a AS (
    SELECT landing_id, street, city, state, postal_code FROM ({{canonical_events}})
    WHERE street IS NOT NULL OR city IS NOT NULL OR state IS NOT NULL OR postal_code IS NOT NULL
), spellings AS (
    SELECT s, min(code) AS state_code FROM (
        SELECT upper(trim(code)) AS s, code FROM reference_codes WHERE code_type = 'state'
        UNION ALL SELECT upper(trim(name)), code FROM reference_codes WHERE code_type = 'state'
        UNION ALL SELECT upper(trim(alias)), code FROM reference_codes WHERE code_type = 'state' AND alias IS NOT NULL
    ) GROUP BY s
), n AS (
    SELECT a.*, upper(regexp_replace(trim(street), '\s+', ' ', 'g')) AS st FROM a
)
SELECT n.landing_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st,
           '(^|\s)STREET$', '\1ST'), '(^|\s)AVENUE$', '\1AVE'), '(^|\s)ROAD$', '\1RD'), '(^|\s)LANE$', '\1LN'),
           '(^|\s)BOULEVARD$', '\1BLVD'), '(^|\s)COURT$', '\1CT') AS street_norm,
       upper(regexp_replace(trim(city), '\s+', ' ', 'g')) AS city_norm,
       sp.state_code,
       CASE WHEN regexp_full_match(trim(postal_code), '[0-9]{5}(-[0-9]{4})?') THEN substr(trim(postal_code), 1, 5) END AS postal_code5,
       n.state AS state_raw,
       CASE WHEN sp.state_code IS NOT NULL AND regexp_full_match(trim(postal_code), '[0-9]{5}(-[0-9]{4})?') THEN 'ok' ELSE 'invalid' END AS address_status
FROM n LEFT JOIN spellings sp ON sp.s = upper(trim(n.state))
