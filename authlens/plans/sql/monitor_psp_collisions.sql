SELECT psp_reference,
       CAST(count(*) AS BIGINT) AS colliding_rows,
       CAST(count(DISTINCT fan_email_token) AS BIGINT) AS distinct_fans,
       CAST(count(DISTINCT amount) AS BIGINT) AS distinct_amounts,
       string_agg(DISTINCT gateway, ', ' ORDER BY gateway) AS gateways
FROM flagged GROUP BY psp_reference
HAVING count(DISTINCT coalesce(fan_email_token, '~')) > 1
