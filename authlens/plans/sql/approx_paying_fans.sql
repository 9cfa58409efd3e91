SELECT gateway, payment_group, CAST(count(*) AS BIGINT) AS payment_attempts,
       CAST(count(DISTINCT fan_email_token) FILTER (WHERE is_approved) AS BIGINT) AS approx_paying_fans
FROM base GROUP BY gateway, payment_group
