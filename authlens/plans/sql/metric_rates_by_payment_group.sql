SELECT gateway, payment_group,
       CAST(count(transaction_key) AS BIGINT) AS payment_attempts,
       CAST(sum(CASE WHEN is_approved THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(transaction_key), 0)
           AS authorisation_rate,
       CAST(sum(CASE WHEN is_approved THEN amount_usd ELSE 0 END) AS DOUBLE)
           / nullif(CAST(sum(amount_usd) AS DOUBLE), 0) AS value_authorisation_rate,
       CAST(count(DISTINCT CASE WHEN is_approved THEN fan_email_token END) AS BIGINT) AS paying_fans,
       CAST(sum(CASE WHEN is_approved THEN amount_usd ELSE 0 END) AS DOUBLE)
           - CAST(sum(CASE WHEN is_approved THEN creator_share_usd ELSE 0 END) AS DOUBLE) AS platform_revenue_usd
FROM base GROUP BY gateway, payment_group
