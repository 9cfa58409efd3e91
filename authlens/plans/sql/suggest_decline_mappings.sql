WITH missed AS (
    SELECT decline_reason_raw, count(*) AS unmapped_rows,
           trim(regexp_replace(translate(decline_reason_raw, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                               '[^A-Z0-9]+', ' ', 'g'), ' ') AS plain
    FROM flagged
    WHERE decline_reason_raw IS NOT NULL AND decline_reason_raw NOT IN (
        SELECT raw_acquirer_response FROM decline_codes WHERE raw_acquirer_response IS NOT NULL)
    GROUP BY 1
),
compared AS (
    SELECT m.decline_reason_raw, decline_reason_std,
           levenshtein(m.plain, trim(regexp_replace(
               translate(raw_acquirer_response, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               '[^A-Z0-9]+', ' ', 'g'), ' ')) AS distance
    FROM missed m, decline_codes
    WHERE m.plain <> '' AND regexp_matches(raw_acquirer_response, '[A-Za-z0-9]')
)
SELECT m.decline_reason_raw, CAST(unmapped_rows AS BIGINT) AS unmapped_rows,
       CAST((SELECT min(distance) FROM compared c WHERE c.decline_reason_raw = m.decline_reason_raw) AS INTEGER) AS edit_distance,
       (SELECT min(decline_reason_std) FROM compared c WHERE c.decline_reason_raw = m.decline_reason_raw
        AND distance = (SELECT min(distance) FROM compared d WHERE d.decline_reason_raw = m.decline_reason_raw)) AS suggested_reason
FROM missed m
