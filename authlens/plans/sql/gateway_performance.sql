SELECT gateway,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE is_approved) AS BIGINT) AS approvals,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 2) AS auth_rate_pct,
       CAST(count(*) FILTER (WHERE gateway_status = 'Declined') AS BIGINT) AS declines,
       CAST(count(*) FILTER (WHERE gateway_status = 'Failed') AS BIGINT) AS failures,
       CAST(round(sum(amount_usd), 2) AS DOUBLE) AS attempted_value,
       CAST(round(sum(amount_usd) FILTER (WHERE is_approved), 2) AS DOUBLE) AS approved_value,
       CAST(round(sum(amount_usd) FILTER (WHERE NOT is_approved), 2) AS DOUBLE) AS declined_value,
       CAST(round(sum(amount_usd) FILTER (WHERE NOT is_approved AND is_retryable_decline), 2) AS DOUBLE)
           AS recoverable_declined_value,
       CAST(round(avg(amount_usd), 2) AS DOUBLE) AS avg_attempt_value
FROM base GROUP BY gateway
