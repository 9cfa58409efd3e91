SELECT 'decline_codes' AS map_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(k) AS BIGINT) AS distinct_keys, CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys
FROM (SELECT raw_acquirer_response AS k, count(*) AS n FROM decline_codes GROUP BY 1)
UNION ALL
SELECT 'avs_codes', CAST(sum(n) AS BIGINT), CAST(count(k) AS BIGINT),
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT)
FROM (SELECT avs_response_raw AS k, count(*) AS n FROM avs_codes GROUP BY 1)
UNION ALL
SELECT 'issuer_segments', CAST(sum(n) AS BIGINT), CAST(count(k) AS BIGINT),
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT)
FROM (SELECT issuer_name_std AS k, count(*) AS n FROM issuer_segments GROUP BY 1)
