SELECT CAST(count(transaction_key) AS BIGINT) AS payment_attempts,
       CAST(sum(CASE WHEN is_approved THEN 1 ELSE 0 END) AS BIGINT) AS approved_payments,
       CAST(sum(CASE WHEN is_approved THEN 0 ELSE 1 END) AS BIGINT) AS declined_payments,
       CAST(sum(CASE WHEN is_approved THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(transaction_key), 0)
           AS authorisation_rate,
       CAST(sum(CASE WHEN is_approved THEN 1 ELSE 0 END) FILTER (WHERE payment_group = 'fan-initiated') AS DOUBLE)
           / nullif(count(transaction_key) FILTER (WHERE payment_group = 'fan-initiated'), 0)
           AS fan_present_authorisation_rate,
       CAST(sum(CASE WHEN is_approved THEN 1 ELSE 0 END) FILTER (WHERE revenue_stream = 'subscription renewal') AS DOUBLE)
           / nullif(count(transaction_key) FILTER (WHERE revenue_stream = 'subscription renewal'), 0)
           AS renewal_authorisation_rate,
       CAST(sum(amount_usd) AS DOUBLE) AS attempted_value_usd,
       CAST(sum(CASE WHEN is_approved THEN amount_usd ELSE 0 END) AS DOUBLE) AS approved_value_usd,
       CAST(sum(CASE WHEN is_approved THEN 0 ELSE amount_usd END) AS DOUBLE) AS declined_value_usd,
       CAST(sum(CASE WHEN is_approved THEN amount_usd ELSE 0 END) AS DOUBLE)
           / nullif(CAST(sum(amount_usd) AS DOUBLE), 0) AS value_authorisation_rate,
       CAST(sum(CASE WHEN NOT is_approved AND business_action IN
                ('retry_at_better_time', 'reroute_or_retry_once', 'step_up_authentication')
                THEN amount_usd ELSE 0 END) AS DOUBLE) AS retry_eligible_declined_value_usd,
       CAST(sum(CASE WHEN NOT is_approved AND business_action IN ('stop_and_treat_as_cancellation', 'hard_stop')
                THEN amount_usd ELSE 0 END) AS DOUBLE) AS do_not_retry_declined_value_usd,
       CAST(sum(CASE WHEN is_approved THEN creator_share_usd ELSE 0 END) AS DOUBLE) AS creator_earnings_usd,
       CAST(sum(CASE WHEN is_approved THEN 0 ELSE creator_share_usd END) AS DOUBLE) AS creator_earnings_lost_usd,
       CAST(sum(CASE WHEN is_approved THEN amount_usd ELSE 0 END) AS DOUBLE)
           - CAST(sum(CASE WHEN is_approved THEN creator_share_usd ELSE 0 END) AS DOUBLE) AS platform_revenue_usd,
       CAST(count(DISTINCT CASE WHEN is_approved THEN fan_email_token END) AS BIGINT) AS paying_fans
FROM base
