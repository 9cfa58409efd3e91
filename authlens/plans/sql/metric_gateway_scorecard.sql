SELECT gateway, revenue_stream,
       CAST(count(transaction_key) AS BIGINT) AS payment_attempts,
       CAST(sum(CASE WHEN is_approved THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(transaction_key), 0)
           AS authorisation_rate,
       CAST(sum(CASE WHEN is_approved THEN amount_usd ELSE 0 END) AS DOUBLE) AS approved_value_usd,
       CAST(sum(CASE WHEN is_approved THEN 0 ELSE amount_usd END) AS DOUBLE) AS declined_value_usd,
       CAST(sum(CASE WHEN is_approved THEN 0 ELSE creator_share_usd END) AS DOUBLE) AS creator_earnings_lost_usd
FROM base GROUP BY gateway, revenue_stream
