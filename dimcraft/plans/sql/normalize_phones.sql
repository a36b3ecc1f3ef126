-- Phones in E.164: extension after the first 'x', longest known dial code for '+' numbers, else North American rules.
WITH p AS (
    SELECT landing_id, phone AS phone_raw, strpos(lower(phone), 'x') AS xpos, starts_with(trim(phone), '+') AS plus
    FROM ({{canonical_events}}) WHERE phone IS NOT NULL
), d AS (
    SELECT *, regexp_replace(CASE WHEN xpos > 0 THEN substr(phone_raw, 1, xpos - 1) ELSE phone_raw END, '[^0-9]', '', 'g') AS digits,
           CASE WHEN xpos > 0 THEN nullif(regexp_replace(substr(phone_raw, xpos + 1), '[^0-9]', '', 'g'), '') END AS phone_extension
    FROM p
), codes AS (SELECT DISTINCT code FROM reference_codes WHERE code_type = 'dial_code'),
m AS (
    SELECT d.*, (SELECT max(length(c.code)) FROM codes c WHERE starts_with(d.digits, c.code)) AS code_len FROM d
), e AS (
    SELECT *, CASE WHEN plus THEN CASE WHEN code_len IS NOT NULL AND length(digits) - code_len BETWEEN 6 AND 12 THEN '+' || digits END
                   WHEN length(digits) = 10 THEN '+1' || digits
                   WHEN length(digits) = 11 AND starts_with(digits, '1') THEN '+' || digits END AS phone_e164
    FROM m
)
SELECT landing_id, phone_raw, phone_e164, phone_extension,
       CASE WHEN phone_e164 IS NOT NULL THEN 'ok' ELSE 'invalid' END AS phone_status
FROM e
